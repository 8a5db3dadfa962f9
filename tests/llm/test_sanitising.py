"""Tests for detecting the PII identifiers that sanitisation masks. All personal data here is synthetic."""

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stridelake.llm.identifiers import find_identifiers
from tests.llm import brute_force

TEXT_FRAGMENTS = [
    *"a_@.- \n+(1é٣",
    "b.c",
    "25",
    "256",
    "1.2",
    "4111 1111",
    "+1 555 010",
]


@settings(max_examples=1_000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join))
def test_find_identifiers_matches_reference_regexes(text):
    assert find_identifiers(text) == brute_force.spans(text, brute_force.PII_PATTERNS)


def test_long_near_matches_do_not_take_quadratic_time():
    assert (
        find_identifiers("a" * 500_000 + "@ " + "1" * 500_000 + ".1 @" + "b." * 200_000)
        == []
    )
