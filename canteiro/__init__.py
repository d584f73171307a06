"""canteiro: construction-credit analytics on Spark.

Two branches that never meet:

* rate series: landed JSON payloads of public rate series become typed
  long-format series, monthly compounded rates, a monthly macro table with a
  real-interest proxy, and a data-quality report;
* proposals: landed credit proposals for real-estate developments become a
  processed table with five credit indicators, an identity gate, and four
  portfolio tables (by viability scenario, region, finishing standard and
  month) that can be exported to a relational serving database.

Every operator is a ``DataFrame -> DataFrame`` function (``canteiro.operators``)
built from Spark's own expressions; ``canteiro.plans`` composes them into
queries over a folder of tables and into publishing jobs; ``canteiro.streaming``
keeps the same tables current from landing folders.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
