"""Test column expressions against their Python standard library equivalents."""

import sys
from datetime import datetime
from fnmatch import fnmatchcase
from itertools import product
from urllib.parse import quote

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from mirrorline.functions.globs import glob_to_regex, matches_regex
from mirrorline.functions.pages import bucket_endpoint, listed_size, listed_time
from mirrorline.functions.patterns import (
    expand_prefix,
    manifest_file_name,
    manifest_name,
    root_prefix,
)
from mirrorline.functions.urls import (
    is_safe_path,
    line_url,
    mirror_path,
    percent_encode,
)
from tests.support import create_df


def evaluate_in_spark(spark, function, values, data_type="string"):
    """Evaluate a column function in Spark and return ``{value: function(value)}``."""
    table = (
        create_df(spark, zip(values), f"value {data_type}")
        .select("value", function(col("value")))
        .toArrow()
    )
    return dict(zip(table[0].to_pylist(), table[1].to_pylist()))


def generate_all_strings(alphabet, max_length):
    return [
        "".join(letters)
        for length in range(max_length + 1)
        for letters in product(alphabet, repeat=length)
    ]


def test_glob_to_regex_matches_fnmatch(spark):
    globs = generate_all_strings("ab*?[]!-", 4) + [
        "[a-c]",
        "[c-a]",
        "[!c-a]",
        "[a-c-e]",
        "[]-a]",
        "[^a]",
        "[a&&b]",
        r"[\]",
        r"\*",
    ]
    globs += ["{a,b}", "a.", "(a|b)", "a+", "$", "𠀋?", "[𠀀-𠀌]", "É*", "%", "_"]
    names = generate_all_strings("ab[]!-", 2) + [
        "c",
        "d",
        "A",
        "^",
        "&",
        "\\",
        "\\a",
        "a\n",
        "{a,b}",
        "a.",
        "𠀋",
        "𠀋𠀋",
        "É",
        "É",
    ]
    candidates = lit(names)
    matched = evaluate_in_spark(
        spark,
        lambda glob: F.filter(
            candidates, lambda name: matches_regex(name, glob_to_regex(glob))
        ),
        globs,
    )
    assert matched == {
        glob: [name for name in names if fnmatchcase(name, glob)] for glob in globs
    }


def test_line_url_strips_same_whitespace_as_python(spark):
    characters = [
        chr(code)
        for code in range(sys.maxunicode + 1)
        if code < 0x3100 or chr(code).isspace()
    ]
    lines = [f"{c}https://h/a{c}b.zip{c}" for c in (*characters, "\ufeff", "")]
    assert evaluate_in_spark(spark, line_url, lines) == {
        line: line.strip() for line in lines
    }


@settings(max_examples=5, deadline=None, database=None)
@given(texts=st.lists(st.text(), min_size=50))
def test_percent_encoding_matches_urllib(spark, texts):
    texts = [*texts, "".join(map(chr, range(128))), "%2F%7E+"]
    assert evaluate_in_spark(spark, percent_encode, texts) == {
        text: quote(text) for text in texts
    }


def test_mirror_path_drops_every_https_scheme_and_nothing_else(spark):
    expected = {
        "https://h/a.zip": "h/a.zip",
        "http://h/a.zip": "http://h/a.zip",
        "HTTPS://h/a%20b": "HTTPS://h/a%20b",
        "https://h/?u=https://x": "h/?u=x",
        "hthttps://tps://h": "https://h",
    }
    assert evaluate_in_spark(spark, mirror_path, expected) == expected


def test_is_safe_path_rejects_absolute_paths_and_traversal(spark):
    expected = dict.fromkeys(["h/a..b", "h/...", "h/./a"], True) | dict.fromkeys(
        ["/a", "..", "../a", "h/.."], False
    )
    assert evaluate_in_spark(spark, is_safe_path, expected) == expected


def test_derives_prefixes_and_manifest_name_from_pattern(spark):
    spec_df = create_df(
        spark,
        [("a/SYMBOL/b/SYMBOL/", "*/x", r"$1\SYMBOL")],
        "pattern string, glob string, symbol string",
    )
    name = manifest_name("pattern", "glob")
    assert spec_df.select(
        root_prefix("pattern"), expand_prefix("pattern", "symbol")
    ).first() == (
        "a/",
        r"a/$1\SYMBOL/b/$1\SYMBOL/",
    )
    assert spec_df.select(name, manifest_file_name(name)).first() == (
        "a_SYMBOL_b_SYMBOL_$*/x.txt",
        "a_SYMBOL_b_SYMBOL_$*%2Fx.txt",
    )


def test_endpoint_is_the_first_single_quoted_assignment(spark):
    expected = {
        "var BUCKET_URL = 'a'; var BUCKET_URL = 'b';": "a",
        "var BUCKET_URL = 'it's\r';": "it's\r",
        "var BUCKET_URL = 'a\n'; var BUCKET_URL = 'b';": "b",
        "var BUCKET_URL = ''; var BUCKET_URL = 'b';": None,
        "var BUCKET_URL='a';": None,
        None: None,
    }
    assert evaluate_in_spark(spark, bucket_endpoint, expected) == expected


def test_listed_sizes_and_times_are_parsed_strictly(spark):
    sizes = {"007": 7, **dict.fromkeys(["", " 7", "7\n", "+7", "7.0", "٧", "9" * 19])}
    assert evaluate_in_spark(spark, listed_size, sizes) == sizes
    valid_times = {"2024-03-10T02:30:00.250Z": datetime(2024, 3, 10, 2, 30, 0, 250_000)}
    expected = valid_times | dict.fromkeys(
        ["2024-03-10", "2024-02-30T00:00:00Z", "2024-03-10T02:30:00+01:00"]
    )
    assert evaluate_in_spark(spark, listed_time, expected) == expected
