"""Recommender models: matrix factorisation and user- and item-based nearest neighbours."""
