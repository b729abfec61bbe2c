"""fourfold: Spark jobs for four kinds of data work.

* price series: settle quote deliveries, daily returns, moving-average forecasts;
* trust network: degree rankings, top-fraction cuts, two-hop recommendations;
* product feed: page extraction, feed parsing and streaming price-band totals;
* user intent: cleaning, hashed-category logistic regression, tuning and scoring.

Subpackages: ``sources`` (readers and writers), ``functions`` (column
expressions), ``operators`` (DataFrame-to-DataFrame transforms),
``streaming`` (Structured Streaming queries) and ``plans`` (whole jobs that
read the raw tables from a folder).
"""

__version__ = "0.1.0"
