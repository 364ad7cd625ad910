import time
from collections import Counter
from math import log2

from hypothesis import given
from hypothesis import strategies as st

from dealscan.llm.secret_scan import WINDOW, find_secrets, highest_entropy, secrets

# All keys and passwords here are made up for the tests.
RANDOM_KEY = "kJ8x2LqPz9vT4bNw7RfY5mHc3"


def entropy(window):
    return -sum(n / len(window) * log2(n / len(window)) for n in Counter(window).values())


@given(st.text("ab1Z/é", min_size=WINDOW, max_size=70))
def test_incremental_entropy_equals_counting_each_window(string):
    expected = max(entropy(string[i:i + WINDOW]) for i in range(len(string) - WINDOW + 1))
    assert abs(highest_entropy(string) - expected) < 1e-9


def test_patterns_take_leftmost_matches_and_then_drop_short_ones():
    assert find_secrets('é PassWord = "abc123"') == [(2, 0, 20)]
    assert find_secrets("password: token:abcdefgh") == []  # "token" is the value of the password, and too short
    assert find_secrets("AKIA" + "Z" * 16 + " AKIA123") == [(0, 1, 20)]
    assert find_secrets("0123456789abcdef01234567 0123456789ABCDEF01234567")[0] == (0, 2, 24)
    assert find_secrets("secret=" + "a1" * 12) == [(0, 0, 31), (7, 2, 31)]


def test_entropy_finds_keys_and_leaves_names_and_placeholders():
    assert find_secrets(f"see {RANDOM_KEY}.") == [(4, 3, 4 + len(RANDOM_KEY))]
    for harmless in ("donaudampfschifffahrtsgesellschaft", "docs/guides/getting_started/install2", "z" * 40, "=" * 60,
                     "example" + RANDOM_KEY, "3f2b8c1e-9d4a-4c7b-8e6f-1a2b3c4d5e6f"):
        assert find_secrets(harmless) == []


def test_placeholder_words_in_a_name_or_path_do_not_hide_the_key():
    for name in ("sample_db_key=", "/srv/example/keys/", "dummy/files/db_key="):
        assert find_secrets(name + RANDOM_KEY) == [(len(name), 3, len(name) + len(RANDOM_KEY))]
    assert find_secrets(f"sample_key={RANDOM_KEY}==") == [(11, 3, 13 + len(RANDOM_KEY))]
    assert find_secrets(f"db_key=example{RANDOM_KEY}") == []


def test_many_keys_take_time_in_proportion():
    line = f"token=abcdef {RANDOM_KEY} token={RANDOM_KEY}\n"
    started = time.process_time()
    found = find_secrets(line * 20_000)
    assert [k for _, k, _ in found[:3]] == [0, 3, 0] and len(found) == 60_000 and time.process_time() - started < 20


def test_nulls_empty_and_very_long_texts(spark):
    frame = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, "word " * 200_000 + "token=abcdef", 0)], "doc_id long, text string, secrets int")
    got = {r.row.doc_id: [tuple(s) for s in r.secrets] for r in secrets(frame).collect()}
    assert got == {1: [], 2: [], 3: [("assign", 1_000_000, 1_000_012)]}
    assert secrets(frame.limit(0)).count() == 0
