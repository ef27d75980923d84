"""Tests for bundle ZIP files."""

import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from mirrorline.sources.zip_blocks import combine_crc

LINES_SCHEMA = "bundle string, manifest string, line_no bigint, url string"
MEMBERS_SCHEMA = "bundle string, manifest string"


@settings(database=None)
@given(st.binary(), st.binary(), st.integers(0, 5_000))
def test_combined_crc_matches_crc_of_concatenated_blocks(first, pattern, n_repeats):
    second = pattern * n_repeats
    assert combine_crc(
        zlib.crc32(first), zlib.crc32(second), len(second)
    ) == zlib.crc32(first + second)
