"""facetry: faceted data exploration on Spark.

Ingest delimited files into typed Parquet datasets, keep a catalog of the
datasets and their columns, report each column's values or bounds, filter a
dataset by a declarative facet spec, count words and characters in text, and
load only-new rows by key into Spark or JDBC tables.

Every operator takes and returns lazy DataFrames; nothing is collected unless a
caller asks for it.
"""

import sys

from pyspark import cloudpickle

# Functions shipped to Python workers (Arrow batch operators) are pickled by
# value, so workers need not have this package installed or on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

from facetry.functions.spec import FacetSpecError, parse_spec, spec_condition
from facetry.operators.filters import facet_filter, result_repartition
from facetry.operators.text import char_count, frequent_words, tokenize, word_count

__all__ = [
    "FacetSpecError",
    "char_count",
    "facet_filter",
    "frequent_words",
    "parse_spec",
    "result_repartition",
    "spec_condition",
    "tokenize",
    "word_count",
]
