"""Reusable distributed DataFrame transformations that tolerate key skew."""
