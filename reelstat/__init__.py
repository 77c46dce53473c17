"""reelstat: ratings analytics and rating prediction on Spark.

The package turns a table of (user, movie, rating, time) rows and a movie
catalogue into cleaned and enriched facts, profiles, hold-out splits,
additive effect models, factor models and RMSE scoreboards.  Every operator
is a function from DataFrame to DataFrame built on Spark SQL expressions, so
Catalyst plans the work and it runs unchanged from one laptop core to a
cluster.

Sub-packages:

* ``functions``  - column expressions (titles, weeks, bins, dot products)
* ``sources``    - readers and writers (tables, delimited text, zip archives,
  raw rating lines, triplet files, stored predictions)
* ``operators``  - DataFrame operators (cleaning, enrichment, splits,
  profiles, distributions, effect models, factorisation, evaluation)
* ``plans``      - named jobs that compose the operators over a folder of
  tables, sharing written intermediate tables
* ``streaming``  - Structured Streaming jobs over landed rating-line drops
"""

__version__ = "0.1.0"
