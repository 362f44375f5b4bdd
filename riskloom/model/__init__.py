"""The fraud model: a feature encoder and gradient-boosted trees, stored as two small tables.

MLlib fits the trees. Scoring compiles the encoder and trees into one SQL projection, so training,
batch scoring and streaming share a single definition of every feature.
"""
