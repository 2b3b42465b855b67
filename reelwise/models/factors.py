"""A matrix factorisation model stored as two factor tables keyed by the original 64-bit ids."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace
from functools import cached_property

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.numeric import dot, is_zero, norm
from reelwise.functions.ratings import USER_MOVIE_KEY, cap_at_max_rating
from reelwise.models.settings import NUM_RECOMMENDATIONS, AlsSettings
from reelwise.operators.catalog import filter_to_catalog
from reelwise.operators.dot_search import top_k_by_dot_product, tile_items_by_norm
from reelwise.operators.least_squares import LeastSquares, min_block_count
from reelwise.operators.ranking import top_n
from reelwise.sources import files
from reelwise.sources.sinks import write_table
from reelwise.sources.tables import (
    TableReader,
    get_latest_model_dir,
    get_next_model_dir,
)
from reelwise.sources.workspace import materialize


@dataclass(frozen=True)
class FactorModel:
    """Latent factors: ``users`` has ``user_id, features``; ``movies`` has ``movie_id, features``."""

    users: DataFrame
    movies: DataFrame
    settings: AlsSettings | None = None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FactorModel:
        """Load the latest version at ``path``, falling back to factor tables or a Spark ML model."""
        path = get_latest_model_dir(spark, path) or path
        if files.exists(spark, f"{path}/itemFactors"):
            return cls.from_spark_ml(ALSModel.load(path))
        settings = None
        if files.exists(spark, f"{path}/model.json"):
            metadata = files.read_json(spark, f"{path}/model.json")
            if not metadata["complete"]:
                raise ValueError(f"The model in {path} was not saved to the end.")
            settings = metadata["settings"] and AlsSettings(**metadata["settings"])
        tables = TableReader(spark, path)
        return cls(tables.read("user_factors"), tables.read("movie_factors"), settings)

    @classmethod
    def from_spark_ml(cls, model: ALSModel) -> FactorModel:
        """Build a model from the factors of a Spark ML ``ALSModel``."""
        users = model.userFactors.selectExpr("bigint(id) AS user_id", "features")
        movies = model.itemFactors.selectExpr("bigint(id) AS movie_id", "features")
        return cls(users, movies)

    def save(self, path: str) -> FactorModel:
        """Write a new version at ``path``, commit it once complete, and return the saved model.

        The previous version is left untouched, so an interrupted save loses nothing and this model
        can safely be derived from it.
        """
        spark = self.users.sparkSession
        version_dir = get_next_model_dir(spark, path)
        saved = self.write(version_dir)
        files.commit(spark, version_dir)
        return saved

    def write(self, path: str) -> FactorModel:
        """Write the two factor tables and the settings to a directory that has no readers yet."""
        spark = self.users.sparkSession
        files.write_json(spark, f"{path}/model.json", {"complete": False})
        for table_name, factors in (
            ("user_factors", self.users),
            ("movie_factors", self.movies),
        ):
            float_factors = factors.withColumn(
                "features", F.col("features").cast("array<float>")
            )
            write_table(float_factors, f"{path}/{table_name}.parquet")
        settings = self.settings and asdict(self.settings)
        files.write_json(
            spark, f"{path}/model.json", {"complete": True, "settings": settings}
        )
        return FactorModel.load(spark, path)

    def within(self, catalog: DataFrame) -> FactorModel:
        """Return a copy of the model restricted to the movies in ``catalog``."""
        return replace(self, movies=filter_to_catalog(self.movies, catalog))

    @cached_property
    def rank(self) -> int:
        """The number of latent factors."""
        if self.settings:
            return self.settings.rank
        first_row = self.movies.select(F.size("features")).first()
        return first_row[0] if first_row else 0

    def score(self, pairs: DataFrame, keep_cold: bool = False) -> DataFrame:
        """Add ``score``, the dot product, and ``prediction``, the score capped at 5.

        Cold-start pairs (no user or movie vector) are dropped, or get nulls with ``keep_cold``.
        """
        join_type = "left" if keep_cold else "inner"
        joined = pairs.join(
            self.users.toDF("user_id", "user_vector"), "user_id", join_type
        ).join(self.movies.toDF("movie_id", "movie_vector"), "movie_id", join_type)
        score = dot("user_vector", "movie_vector", self.rank).alias("score")
        return joined.select(*pairs.columns, score).withColumn(
            "prediction", cap_at_max_rating("score")
        )

    def score_stored(self, pairs: DataFrame) -> DataFrame:
        """Like ``score``, but optimised for a materialised table with many pairs per user.

        Joins would shuffle a copy of the user's vector with every pair, so a fitted model scores
        inputs larger than one block in the same blockwise way it was trained.
        """
        if not self.settings or min_block_count(pairs.count(), self.rank) == 1:
            return self.score(pairs)
        user_solver = LeastSquares(pairs, *USER_MOVIE_KEY, self.rank, number_bytes=4)
        return user_solver.products(self.users, self.movies).withColumn(
            "prediction", cap_at_max_rating("score")
        )

    def recommend(
        self,
        seen: DataFrame,
        n: int = NUM_RECOMMENDATIONS,
        users: DataFrame | None = None,
        tiles: DataFrame | None = None,
    ) -> DataFrame:
        """Return the top ``n`` movies for each user, excluding the pairs in ``seen``.

        ``users`` restricts the result to a table of distinct ``user_id``; its optional ``wanted``
        column overrides ``n``. Pass materialised ``movie_tiles`` as ``tiles`` to reuse them across
        calls. Returns ``user_id, place, movie_id, score``.
        """
        query_users = self.users
        if users is not None:
            query_users = materialize(query_users.join(users, "user_id"))
            seen = seen.join(query_users, "user_id", "left_semi")
        if "wanted" not in query_users.columns:
            query_users = query_users.withColumn("wanted", F.lit(n))
        return top_k_by_dot_product(
            query_users.selectExpr("user_id AS query_id", "features", "wanted"),
            self.movies.toDF("item_id", "features") if tiles is None else tiles,
            seen.select(*USER_MOVIE_KEY).toDF("query_id", "item_id"),
        ).toDF("user_id", "place", "movie_id", "score")

    def movie_tiles(self) -> DataFrame:
        """Return the movie factors tiled by norm, the layout that ``recommend`` uses."""
        return tile_items_by_norm(self.movies.toDF("item_id", "features"))

    def audience(self, seen: DataFrame, n: int = NUM_RECOMMENDATIONS) -> DataFrame:
        """Return the top ``n`` users for each movie, excluding the pairs in ``seen``.

        The columns are ``movie_id, place, user_id, score``.
        """
        return top_k_by_dot_product(
            self.movies.toDF("query_id", "features").withColumn("wanted", F.lit(n)),
            self.users.toDF("item_id", "features"),
            seen.selectExpr("movie_id AS query_id", "user_id AS item_id"),
        ).toDF("movie_id", "place", "user_id", "score")

    def similar_movies(self, n: int = NUM_RECOMMENDATIONS) -> DataFrame:
        """Return each movie's ``n`` nearest neighbours by cosine similarity.

        The columns are ``movie_id, place, similar_movie_id, similarity``. Zero vectors cannot be
        normalised and are excluded.
        """
        norms = F.array_repeat(norm("features"), F.size("features"))
        unit_vector = F.zip_with(
            "features", norms, lambda value, l2_norm: value / l2_norm
        )
        normalized = self.movies.where(~is_zero("features")).select(
            "movie_id", unit_vector
        )
        normalized = materialize(normalized.toDF("item_id", "features"))
        queries = normalized.toDF("query_id", "features").withColumn(
            "wanted", F.lit(n + 1)
        )
        nearest = top_k_by_dot_product(queries, normalized, at_nine_decimals=True)
        neighbors = top_n(
            nearest.where("query_id != item_id"), ["query_id"], ["place"], n
        )
        return neighbors.toDF("movie_id", "place", "similar_movie_id", "similarity")
