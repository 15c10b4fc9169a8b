"""DuckDB SQL fragments for the equivalent SQL that tests compare each query with.

They restate the text rules in DuckDB's dialect: RE2's ``\\s`` lacks the
vertical tab, so separator classes are spelled out, and the UTF-16 tie-break
maps U+E000..U+FFFF above every supplementary character.
"""

# One leading U+FEFF removed.
def no_bom(col: str) -> str:
    return f"regexp_replace({col}, '^\\x{{FEFF}}', '')"


# Whitespace tokens of a line.
def a_tokens(col: str) -> str:
    return f"regexp_extract_all({col}, '[^ \\t\\n\\r\\f]+')"


# Split tokens of a line.
SPLIT_CLASS = "[ \\t\\n\\x0B\\f\\r\\x{A0}]+"


def b_tokens(col: str) -> str:
    trimmed = f"regexp_replace({col}, '{SPLIT_CLASS}$', '')"
    return (
        f"(CASE WHEN {col} = '' THEN [''] WHEN {trimmed} = '' THEN []::VARCHAR[] "
        f"ELSE string_split_regex({trimmed}, '{SPLIT_CLASS}') END)"
    )


# Sort key equal to UTF-16 code-unit order.
def utf16(col: str) -> str:
    return (
        f"list_transform(string_split({col}, ''), lambda c: CASE WHEN unicode(c) BETWEEN 57344 AND 65535 "
        f"THEN unicode(c) + 2097152 ELSE unicode(c) END)"
    )


# Every line once, BOM dropped, null lines kept.
LINES_ONCE = f"SELECT DISTINCT line_id, file_id, line_no, {no_bom('line')} AS line FROM corpus_lines"


def stop_of(list_name: str) -> str:
    return (
        "SELECT DISTINCT split_part(line, chr(9), 1) AS word FROM stopword_lines "
        f"WHERE list_name = '{list_name}' AND line IS NOT NULL"
    )


def side_lines(left: str, right: str, label: str = "corpus") -> str:
    """(side, line_id, file_id, line) for two labels; non-null lines only."""
    return (
        f"SELECT 1 AS side, l.line_id, l.file_id, l.line FROM ({LINES_ONCE}) l JOIN corpus_files f "
        f"ON l.file_id = f.file_id WHERE f.{label} = '{left}' AND l.line IS NOT NULL "
        f"UNION ALL SELECT 2 AS side, l.line_id, l.file_id, l.line FROM ({LINES_ONCE}) l JOIN corpus_files f "
        f"ON l.file_id = f.file_id WHERE f.{label} = '{right}' AND l.line IS NOT NULL"
    )


def side_tokens(left: str, right: str, tokenizer: str = "a", label: str = "corpus") -> str:
    """(side, line_id, pos, word) tokens of two labelled corpora, all tokens."""
    fn = a_tokens if tokenizer == "a" else b_tokens
    return (
        f"SELECT side, line_id, file_id, CAST(generate_subscripts(t, 1) AS INTEGER) AS pos, unnest(t) AS word "
        f"FROM (SELECT side, line_id, file_id, {fn('line')} AS t FROM ({side_lines(left, right, label)}))"
    )


def kept_side_tokens(left: str, right: str, tokenizer: str = "a", stop: str = "default", label: str = "corpus") -> str:
    return (
        f"SELECT * FROM ({side_tokens(left, right, tokenizer, label)}) "
        f"WHERE word NOT IN (SELECT word FROM ({stop_of(stop)}))"
    )


def ranked(inner: str, limit: int | None = 20) -> str:
    """Add rnk over (word, cnt) rows in the ranking order and keep the first ``limit``."""
    where = f"WHERE rnk <= {limit}" if limit else ""
    return (
        "SELECT rnk, word, cnt FROM (SELECT CAST(row_number() OVER (ORDER BY cnt DESC, "
        f"{utf16('word')}) AS BIGINT) AS rnk, word, CAST(cnt AS BIGINT) AS cnt FROM ({inner})) {where}"
    )
