"""Compare the vocabularies of text corpora with Spark.

The library reads corpora (text files, line tables or document tables),
splits lines into words with one of two tokenizers, removes stopwords, finds
the words two corpora share and ranks them by combined or one-sided frequency
with a deterministic tie-break. Every step is a DataFrame-in, DataFrame-out
function built from Spark's own expressions, so Catalyst plans the whole job.
"""

__version__ = "0.1.0"
