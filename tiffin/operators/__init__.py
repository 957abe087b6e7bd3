"""Relational building blocks shared by the analyses and the loading jobs."""
from tiffin.operators.joins import delivery_counts, not_in_anti_join, with_delivery_counts
from tiffin.operators.ranking import keep_top, rank_within, top_k_global

__all__ = [ "delivery_counts", "not_in_anti_join",
           "with_delivery_counts", "keep_top", "rank_within", "top_k_global"]
