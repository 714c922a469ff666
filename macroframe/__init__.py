"""Annual cross-country economic indicator panels, built and queried with Spark.

The package reads landed feed tables (World Bank, FAOSTAT, BIS, ILOSTAT and
OECD records), reconciles their country codes, averages them to years,
corrects wages for currency redenominations, converts values to US dollars,
rebases every series to a common year and answers coverage, single-country
and cross-country questions.  Every operator is a function from DataFrames
to a DataFrame, so Catalyst plans the whole chain at once.
"""

__version__ = "0.1.0"
