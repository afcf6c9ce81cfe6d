"""orderwash: a Spark-native cleaning and quality-reporting engine for retail order files.

Files of mixed CSV layouts land in a zone; orderwash brings their lines to one typed order
schema, quarantines rows that break the order contract, removes repeated business keys within
each file, and reports stage counts per file and per run. Everything is expressed with the
DataFrame API so that Catalyst plans it and the work spreads over the cluster.
"""

from orderwash.contract import CANONICAL_COLUMNS, KEY_COLUMNS, NON_KEY_COLUMNS

__all__ = ["CANONICAL_COLUMNS", "KEY_COLUMNS", "NON_KEY_COLUMNS"]
