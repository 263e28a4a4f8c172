"""cinestat: rating analytics, prediction and recommendation jobs on Spark.

The package turns raw movie-rating logs and catalog files into clean tables,
exploratory statistics, model features, a forward-selected linear model, a
small neural network and per-user ranked recommendations.  Every step is a
DataFrame-to-DataFrame function, so Catalyst plans the whole job; only
model-sized results (moment matrices, coefficients, network weights,
histograms of at most a few hundred rows) ever reach the Spark driver.

Layout:

* ``functions`` - column expressions (text, calendar, numeric helpers).
* ``sources``   - readers for the tables, delimited text lines and saved
                  artifacts.
* ``operators`` - relational building blocks: cleaning, statistics, split,
                  features, linear model, ranking, density, smoothing,
                  network, upserts.
* ``streaming`` - Structured Streaming versions of the ingest and state jobs.
* ``plans``     - end-to-end jobs and the query functions ``f(spark, folder)``.
"""

__version__ = "0.1.0"
