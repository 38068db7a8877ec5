"""vitrine: a Spark-native warehouse for retail cosmetics product catalogues.

Raw catalogue lines are read with a declared schema, profiled, cleaned and
enriched with price and rating features, then split into staging, dimension
and fact tables that are loaded by full refresh.  Analytic models, reports
and declarative data-quality checks run on the loaded tables.  Everything is
expressed as DataFrame or Spark SQL plans, so the same code runs on a laptop
(``local[*]``) or a large cluster.
"""

__version__ = "0.1.0"
