"""Spark-native preparation of supply-chain planning data.

Two families of jobs live here:

* data-quality checks over sales, stock, sell-out, price and promo tables
  (values below a bound, keys missing from a related table, gaps in time,
  dates no price or listing interval covers), collected into one issue table
  labelled by product, location, customer and channel hierarchy level and
  summarised by type, table and severity;
* forecast disaggregation, which cuts interval forecasts into days, weeks or
  months and shares each measure by day count so that totals are preserved.

Every operator is a function from DataFrames to a DataFrame built from
Spark's own expressions, so Catalyst prunes columns, pushes filters into the
scans and plans the shuffles.
"""

__version__ = "0.1.0"
