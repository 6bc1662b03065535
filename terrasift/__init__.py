"""terrasift: Spark jobs that turn landed open-data files into a territorial catalogue.

The library screens portal search results, infers which columns of each landed file
carry geography, keeps the rows that lie inside one territory, keeps harvest state
between runs, maps source metadata to one record format and answers catalogue
questions. Every job is a function from DataFrames to DataFrames; the territory is
data (a gazetteer table), not constants.
"""

from terrasift.territory import Territory

__all__ = ["Territory"]
