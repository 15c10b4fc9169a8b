"""Random lines through both variants, against a brute-force implementation of the rules."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from corpus_frames import lines_df
from sharedvocab.plans.shared_words import kept_side_tokens, shared_words
from sharedvocab.sources.stopwords import stopwords_from_lines

# Characters chosen to hit every separator rule and the UTF-16 tie-break.
ALPHABET = [" ", "\t", "\x0b", "\x0c", "\r", "\xa0", "　", "a", "b", "A", ",", "é", "\U0001F600", "～", "﻿"]


def a_tokens(line):
    return re.findall(r"[^ \t\n\r\f]+", line)


def b_tokens(line):
    if line == "":
        return [""]
    parts = re.split(r"[ \t\n\x0b\f\r\xa0]+", line)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def brute(left, right, stop, variant, n):
    tokenize = a_tokens if variant == "total" else b_tokens
    counts = [{}, {}]
    for i, side in enumerate((left, right)):
        for line in side:
            for word in tokenize(line):
                if word not in stop:
                    counts[i][word] = counts[i].get(word, 0) + 1
    shared = [w for w in counts[0] if w in counts[1]]
    scored = [(w, counts[0][w] + (counts[1][w] if variant == "total" else 0)) for w in shared]
    scored.sort(key=lambda x: (-x[1], x[0].encode("utf-16-be")))
    if n > 0:
        scored = scored[:n]
    return [(i + 1, w, c) for i, (w, c) in enumerate(scored)]


# Random lines made up by the test from the alphabet above.
lines = st.lists(st.text(alphabet=ALPHABET, max_size=12), max_size=8)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(left=lines, right=lines, stop=st.lists(st.sampled_from(["", "a", "b", " ", "a,", "A"]), max_size=3),
       n=st.sampled_from([0, 1, 3]))
def test_both_variants_match_brute_force(spark, left, right, stop, n):
    sides = lines_df(spark, left, right)
    stop_words = stopwords_from_lines(spark.createDataFrame([(w,) for w in stop], "line string"))
    for variant, tokenizer in (("total", "whitespace"), ("left", "split")):
        kept = kept_side_tokens(sides, stop_words, tokenizer)
        got = [(r.rnk, r.word, r.cnt) for r in shared_words(kept, variant, n).orderBy("rnk").collect()]
        assert got == brute(left, right, set(stop), variant, n)
