"""Query tests with hand-computed results, covering ties, a duplicate line and groups with no words.

Word counts: folder x has a=2, b=2, c=2, d=1; folder y has d=2, e=1; folder z has no words.
"""

from datetime import date
from math import exp, log, sqrt
from statistics import correlation, linear_regression

import pytest

from lexitally.queries.catalog import all_queries
from tests import awkward_tables
from tests.awkward_tables import at
from tests.helpers import assert_rows
from tests.plain_fernet import make_test_key

UPLOADS = [
    (1, "x", "a.txt", 0, [(1, "A b-a"), (3, "c"), (3, "c")]),
    (2, "x", "a.txt", 0, [(1, "b d")]),
    (3, "y", "_h", 7, [(1, "d d e"), (2, None)]),
    (4, "z", "blank", 8, [(1, "!")]),
    (5, "y", "none", 8, []),
]
REPORTS = [
    (1, "p", 0, "tsv", ["total_words:4", "gone\t1", "same\t2", "up\t1"]),
    (2, "p", 0, "csv", ["total_words:9", "up,4", "same,2", "junk", "up,9", "New!,2"]),
    (3, "q", 0, "tsv", ["new\t2"]),
    (4, "r", 0, "tsv", ["lost\t5"]),
    (5, "r", 1, "tsv", []),
]
TABLES = {
    "corpus_files": [
        (file_id, folder, name, None, at(day), None)
        for file_id, folder, name, day, _ in UPLOADS
    ],
    "corpus_lines": [
        (file_id, line_no, folder, at(day), None, value)
        for file_id, folder, _, day, lines in UPLOADS
        for line_no, value in lines
    ],
    "documents": [
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate(["Ab ab é1", "Ab", None])
    ],
    "report_files": [
        (report_id, path, at(day), fmt, None, report_id == 2, 1)
        for report_id, path, day, fmt, _ in REPORTS
    ],
    "report_lines": [
        (report_id, *line)
        for report_id, *_, lines in REPORTS
        for line in enumerate(lines, 1)
    ],
    "report_keys": [(1, "label", make_test_key(1)), (2, "label", "cut")],
    "sealed_totals": [(1, 1, at(3), "token")] * 2,
    "run_totals": [(1, 9, at(0), 5), (2, None, at(0), 5)],
    "word_lists": [("stop", " A "), ("stop", "a"), ("stop", None), ("watch", "b")],
}

JAN_1, JAN_4, JAN_8, JAN_9 = (date(2024, 1, day) for day in (1, 4, 8, 9))
X_LOG_RANK_FREQUENCY = [log(1), log(2), log(3), log(4)], [
    log(2),
    log(2),
    log(2),
    log(1),
]
X_ZIPF_FIT = linear_regression(*X_LOG_RANK_FREQUENCY)
FILE_SIZES = [(1, 5, 3), (2, 2, 2), (3, 3, 2)]
HEAPS_FIT = linear_regression([log(5), log(2), log(3)], [log(3), log(2), log(2)])

EXPECTED = {
    "tokenizer_settings_comparison": [
        ("default", 4, 2, "ab"),
        ("letters", 3, 1, "ab"),
        ("unicode", 4, 2, "ab"),
        ("cased", 4, 3, "Ab"),
        ("unlowered", 4, 3, "b"),
    ],
    "case_sensitive_word_count": [("Ab", 2, 3), ("ab", 1, 3), ("1", 1, 1)],
    "discarded_characters": [(ord("-"), 1, 1), (ord("!"), 1, 0)],
    "stripped_word_count": [
        ("a", 1, 2),
        ("ba", 1, 0),
        ("b", 1, 2),
        ("c", 2, 2),
        ("d", 3, 3),
        ("e", 1, 1),
    ],
    "upload_status": [
        (1, "x", "a.txt", "replaced", "counted", 5),
        (2, "x", "a.txt", "counted", "seen", 2),
        (3, "y", "_h", "hidden", "hidden", 3),
        (4, "z", "blank", "counted", "counted", 0),
        (5, "y", "none", "counted", "counted", 0),
    ],
    "line_delivery_audit": [
        (1, 2, 1, 1, 5, 1),
        (2, 1, 0, 0, 2, 0),
        (3, 2, 0, 0, 3, 0),
        (4, 1, 0, 0, 0, 0),
    ],
    "key_usage": [
        (1, "usable", 1, 1, 0, JAN_4),
        (2, "unusable", 0, 0, 0, None),
        (9, "unknown", 0, 0, 1, JAN_1),
        (None, "unknown", 0, 0, 1, JAN_1),
    ],
    "report_rows_scan": [
        *[(1, 2, 1, "gone", 1), (1, 3, 2, "same", 2), (1, 4, 3, "up", 1)],
        *[
            (2, 2, 1, "up", 4),
            (2, 3, 2, "same", 2),
            (2, 5, 3, "up", 9),
            (2, 6, 4, "New!", 2),
        ],
        *[(3, 1, 1, "new", 2), (4, 1, 1, "lost", 5)],
    ],
    "report_changes": [
        ("p", "gone", 1, None, "removed"),
        ("p", "up", 1, 4, "changed"),
        ("p", "New!", None, 2, "added"),
        ("r", "lost", 5, None, "removed"),
    ],
    "merge_latest_reports": [(1, "new", 4, 10), (2, "up", 4, 10), (3, "same", 2, 10)],
    "replaced_file_correction": [
        ("a", 2, 0, -2),
        ("b", 1, 1, 0),
        ("c", 2, 0, -2),
        ("d", 2, 3, 1),
        ("e", 1, 1, 0),
    ],
    "ranked_vocabulary": [
        (1, "d", 3, 3, 0.3),
        (2, "a", 2, 5, 0.5),
        (3, "b", 2, 7, 0.7),
        (4, "c", 2, 9, 0.9),
        (5, "e", 1, 10, 1.0),
    ],
    "frequency_spectrum": [(1, 1, 0.2, 0.1), (2, 3, 0.6, 0.6), (3, 1, 0.2, 0.3)],
    "word_totals_rollup": [
        *[
            ("day", "x", JAN_1, 4, 7, 4),
            ("day", "y", JAN_8, 2, 3, 2),
            ("day", "z", JAN_9, 1, 0, 0),
        ],
        *[
            ("folder", "x", None, 4, 7, 4),
            ("folder", "y", None, 2, 3, 2),
            ("folder", "z", None, 1, 0, 0),
        ],
        ("all", None, None, 7, 10, 5),
    ],
    "vocabulary_growth": [
        (JAN_1, 7, 4, 7, 4),
        (JAN_8, 3, 1, 10, 5),
        (JAN_9, 0, 0, 10, 5),
    ],
    "file_word_stats": [
        (1, 3, 5, 3, 1, "a"),
        (2, 1, 2, 2, 2, "b"),
        (3, 2, 3, 2, 1, "d"),
        (4, 1, 0, 0, 0, None),
        (5, 0, 0, 0, 0, None),
    ],
    "rank_frequency_fit": [
        (
            "x",
            4,
            -X_ZIPF_FIT.slope,
            exp(X_ZIPF_FIT.intercept),
            correlation(*X_LOG_RANK_FREQUENCY) ** 2,
        ),
        ("y", 2, 1.0, 2.0, 1.0),
    ],
    "vocabulary_size_fit": [
        (file_id, total, distinct, HEAPS_FIT.slope, expected, distinct / expected)
        for file_id, total, distinct in FILE_SIZES
        for expected in [exp(HEAPS_FIT.intercept) * total**HEAPS_FIT.slope]
    ],
    "top_content_words_per_folder": [
        *[("x", 1, "b", 2, 2 / 7), ("x", 2, "c", 2, 2 / 7), ("x", 3, "d", 1, 1 / 7)],
        *[("y", 1, "d", 2, 2 / 3), ("y", 2, "e", 1, 1 / 3)],
    ],
    "folder_keywords": [
        *[
            ("x", position, word, 2, 0, 4 * log(10 / 7))
            for position, word in enumerate("abc", 1)
        ],
        ("y", 1, "e", 1, 0, 2 * log(10 / 3)),
        ("y", 2, "d", 2, 1, 4 * log(2 / 0.9) + 2 * log(1 / 2.1)),
    ],
    "file_keywords": [
        *[
            (1, 1, "a", 2, 1, 2 * log(3)),
            (1, 2, "c", 2, 1, 2 * log(3)),
            (1, 3, "b", 1, 2, log(1.5)),
        ],
        *[(2, 1, "b", 1, 2, log(1.5)), (2, 2, "d", 1, 2, log(1.5))],
        *[(3, 1, "e", 1, 1, log(3)), (3, 2, "d", 2, 2, 2 * log(1.5))],
    ],
    "trending_words": [
        (JAN_8, 1, "e", 1, 0, 2 * 7 / 3),
        (JAN_8, 2, "d", 2, 1, 1.5 * 7 / 3),
    ],
    "folder_similarity": [("x", "y", 1, 3, 1, 2 / sqrt(13 * 5))],
    "word_pair_counts": [
        *[("a", "b", 1, 3.0), ("b", "a", 1, 3.0), ("a", "c", 1, 3.0)],
        *[("b", "d", 1, 1.5), ("d", "d", 1, 1.5), ("d", "e", 1, 3.0)],
    ],
    "approx_line_length_quantiles": [
        *[("x", 50, 4, 3, 1), ("x", 90, 4, 3, 3), ("x", 99, 4, 3, 3)],
        *[("y", 50, 2, 3, 0), ("y", 90, 2, 3, 3), ("y", 99, 2, 3, 3)],
        *[("z", 50, 1, 0, 0), ("z", 90, 1, 0, 0), ("z", 99, 1, 0, 0)],
    ],
}


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    return awkward_tables.write(tmp_path_factory.mktemp("worked"), TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_rows(spark, worked_dir, name):
    assert_rows(all_queries()[name](spark, worked_dir), EXPECTED[name])
