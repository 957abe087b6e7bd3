"""Business analyses over the five marketplace tables.

Each analysis is a function of a :class:`tiffin.model.Tables` bundle (plus
parameters with the project's defaults) that returns a lazy DataFrame. Facts
are aggregated by their join key before they meet a dimension, so the large
tables are shuffled once, as partial aggregates, and a hot restaurant or
customer never lands whole in one task.
"""
