"""reelrank: rating analytics and recommendation on Apache Spark.

Loads movie ratings from a typed feed and legacy text drops, builds a fact
table, makes reproducible stratified holdouts, explores the data, fits and
tunes a regularized additive model of movie, user, genre and age effects,
evaluates it against baselines and recommends movies for new and existing
users -- all as DataFrame jobs that scale with the cluster.
"""

__version__ = "0.1.0"
