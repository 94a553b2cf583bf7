"""Title case against a direct per-character statement of the rule, on random texts."""

import unicodedata

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from routewatch.functions import title_case

LETTERS = "abcdeéèêëàâäîïôöûüùçñåøæœÿzqxw" + "ABCDEÉÈÊËÀÂÄÎÏÔÖÛÜÙÇÑÅØÆŒZQXW"
OTHERS = "'-_ 0123456789.()/" + "\u0301\u0300\u00a0\t"  # combining accents, no-break space, tab
TEXT = st.text(alphabet=LETTERS + OTHERS, max_size=30)


def expected(s: str) -> str:
    out, prev_letter = [], False
    for ch in s:
        is_letter = unicodedata.category(ch).startswith("L")
        out.append((ch.upper() if not prev_letter else ch.lower()) if is_letter else ch)
        prev_letter = is_letter
    return "".join(out)


@settings(max_examples=6, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=60))
def test_title_case_matches_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    once = [r[0] for r in df.select(title_case("s")).collect()]
    assert once == [expected(t) for t in texts]
    twice = [r[0] for r in df.select(title_case(title_case(F.col("s")))).collect()]
    assert twice == once
