"""Small DataFrames that the tests share."""


def lines_df(spark, left, right):
    """(side, line) rows from two lists of lines."""
    rows = [(1, x) for x in left] + [(2, x) for x in right]
    return spark.createDataFrame(rows, "side int, line string")


def stop_df(spark, text):
    """Stopwords named by the lines of a stopword file's text."""
    from sharedvocab.sources.stopwords import stopwords_from_lines

    lines = text.split("\n")
    if text.endswith("\n"):
        lines = lines[:-1]
    return stopwords_from_lines(spark.createDataFrame([(x,) for x in lines], "line string"))
