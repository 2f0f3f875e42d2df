"""Small tables of edge cases. All text, keys and corrupted tokens in them are synthetic test data."""

import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from lexitally.sources.tables import SCHEMAS
from tests.plain_fernet import make_test_key, encrypt

MAX_INT64 = 2**63 - 1
KEYS = {
    1: None,
    2: make_test_key(2),
    3: f" {make_test_key(251)}\n",
    4: make_test_key(4)[:-1],
    5: make_test_key(5),
    6: "",
}

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}

EDGE_CASE_LINES = [
    None,
    "",
    " \t ",
    "Don't stop-me_now 3.14, 007 7 10 9",
    '"Quoted," he said \\ "" \\" a,b #hash back\\',
    "Café Straße niño Kelvin ﬁne é x² soft­hyphen",
    "a\tb c\x0cd\x0be a-b-c a--b \U0001f56f in\U0001f56fside",
    "αβγ ЖУК 山川 total_words:5",
    "!!! ...",
    "long" * 750,
]

COUNT_VALUES = [
    *[
        None,
        "",
        "no tab",
        "total_words:9",
        "x\t",
        "x\t1.0",
        "x\t1_000",
        "x\t2e3",
        "x\t1\t2",
        "x\t+",
        "x\t٣",
    ],
    *[
        "x\t 4",
        "x\t\x014",
        f"x\t{MAX_INT64 + 1}",
        f"x\t{-MAX_INT64 - 2}",
        f"x\t{10**50}",
    ],
    *[
        "Don't\t2",
        "dont\t+1",
        "DONT!\t 004 ",
        "--\t5",
        " a b\t1",
        "\t7",
        "zero\t3",
        "zero\t-3",
        "tabs\t\t2\x0b",
    ],
    *[
        f"big\t{MAX_INT64}",
        f"BIG\t{MAX_INT64}",
        f"big!\t{-MAX_INT64}",
        f"low\t{-MAX_INT64 - 1}",
        f"padded\t{7:060d}",
    ],
]


def at(days, hours=12):
    """Return the timestamp at the given offset from midnight UTC on Monday 1 January 2024."""
    return datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(days=days, hours=hours)


def build_tables():
    """Return the rows of every table as tuples in schema column order."""
    return {
        **_build_corpus_tables(),
        **_build_report_tables(),
        **_build_totals_tables(),
        **_build_small_tables(),
    }


def write(output_dir, tables):
    """Write each table to a Parquet file in the directory and return the directory path."""
    for name, rows in tables.items():
        columns = [column.split() for column in SCHEMAS[name].split(", ")]
        schema = pa.schema(
            [(column, _ARROW_TYPES[sql_type]) for column, sql_type in columns]
        )
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema),
            output_dir / f"{name}.parquet",
            row_group_size=64,
        )
    return str(output_dir)


def _generate_lines(seed, n_lines):
    rng = random.Random(seed)
    vocabulary = "the of whale ship sea river stone letter night crown".split()
    weights = [8, 4, *[rng.random() * 3 for _ in vocabulary[2:]]]
    return [
        " ".join(rng.choices(vocabulary, weights, k=rng.randint(1, 9)))
        for _ in range(n_lines)
    ]


def _build_corpus_tables():
    typos = [
        "station " * 32,
        "statiom " * 16,
        "statom " * 8,
        "sstatom " * 4,
        "stations " * 17,
        "ration nation stat1on",
    ]
    boilerplate = ["This text is made up for a test and says nothing at all."] * 5 + [
        "ha " * 12
    ]
    uploads = [
        (
            1,
            "input_dir",
            "dump.txt",
            at(0, 0),
            "novel",
            _generate_lines(1, 90) + EDGE_CASE_LINES,
        ),
        (
            9,
            "input_dir",
            "twice.txt",
            at(1),
            "news",
            _generate_lines(2, 6) + ["vanishing"],
        ),
        (
            2,
            "input_dir",
            "twice.txt",
            at(2),
            "news",
            _generate_lines(3, 6) + ["appearing"],
        ),
        (3, "input_dir", "Twice.txt", at(6, 23.9999), "News", boilerplate),
        (4, "Library", "tie.txt", at(7, 0), "verse", _generate_lines(4, 4)),
        (5, "Library", "tie.txt", at(7, 0), None, typos),
        (6, "library", "emptied.txt", at(8), "novel", _generate_lines(5, 5)),
        (7, "library", "emptied.txt", at(9), "manual", []),
        (8, "library", "_hidden.txt", at(9), None, ["hidden words"]),
        (10, "library", ".swap", at(9), None, ["swapped words"]),
        (11, "library", "big.txt._COPYING_", at(10), None, ["unfinished words"]),
        (12, "library", "old/x.txt", at(10), None, ["buried words"]),
        (13, "library", "old", at(10), None, _generate_lines(6, 3)),
        (14, "007", "a [b] {c}*?+%41=é:~", at(21), "verse", EDGE_CASE_LINES),
        (15, "7", "", at(25, 0), "novel", _generate_lines(7, 7)),
        (16, "", "..", at(28), "news", _generate_lines(8, 7)),
        (17, "a/../b c+é*", "copy.txt", at(29), "unseen", _generate_lines(8, 7)),
        (18, "wordless", "blank.txt", at(30), None, [None, "", "?!"]),
        (19, "x._COPYING_", "alone.txt", at(34, 23), None, ["solitary unshared"]),
    ]
    lines = [(99, 1, "orphans", at(34, 1), None, "the file of this line is unknown")]
    for file_id, folder, _, landed_at, _, values in uploads:
        modified_at = [
            None,
            landed_at - timedelta(days=30),
            landed_at + timedelta(hours=13),
        ][file_id % 3]
        for index, value in enumerate(values):
            line_no = 1 + index + index // 4 * (70_000 if file_id == 1 else 1)
            lines.append((file_id, line_no, folder, landed_at, modified_at, value))
    lines += lines[3::11] + lines[3:4] * 40
    random.Random(0).shuffle(lines)
    texts = [
        *EDGE_CASE_LINES,
        "two\nlines\r\nor three\rThe THE the\n",
        " padded ",
        *_generate_lines(9, 5),
    ]
    sources = [None, "", "web", "Web"]
    return {
        "corpus_files": [
            (*identifiers, None, timestamp, genre)
            for *identifiers, timestamp, genre, _ in uploads
        ],
        "corpus_lines": lines,
        "documents": [
            (
                index,
                text,
                "en" if index % 2 else None,
                sources[min(index, 2 + index % 2)],
                None,
            )
            for index, text in enumerate(texts)
        ],
    }


def _build_report_tables():
    def make_encrypted_header(key_id, plaintext):
        return f"total_words:{encrypt(KEYS[key_id], plaintext)}"

    reports = [
        ("a", 0, "tsv", None, False, None, ["total_words:1", "oldest\t1"]),
        (
            "a",
            1,
            "tsv",
            None,
            False,
            None,
            ["total_words: 9\t", "the\t4", "10\t2", "9\t2", "gone\t1"],
        ),
        (
            "a",
            1,
            "csv",
            None,
            True,
            2,
            [
                make_encrypted_header(2, b"11"),
                "the,5",
                "10,2",
                "9,2",
                "junk",
                "New,1",
                "the,1",
                "a\t1",
            ],
        ),
        (
            "b",
            2,
            "tsv",
            2,
            True,
            3,
            [f"{make_encrypted_header(3, b'50')} ", "Don't\t7", "dont\t3"],
        ),
        ("b", 3, "tsv", None, False, None, []),
        (
            "c",
            2,
            "tsv",
            3,
            False,
            None,
            [
                "b\t1",
                "total_words:4",
                "total_words:\t2",
                "a\t2",
                "\t-1",
                "é\t-1",
                "z\t-1",
            ],
        ),
        ("d", 2, "csv", 0, False, None, ["total_words:x,3", '"a,b",2', '"q",1']),
        ("e", 2, "tsv", 1, False, None, ["total_words:2", "over\t3"]),
        ("f", 2, "tsv", None, True, 2, [make_encrypted_header(5, b"1"), "DONT\t1"]),
        ("g", 2, "tsv", None, True, 2, ["total_words:0"]),
        ("h", 2, "tsv", None, True, 4, [make_encrypted_header(2, b"0")]),
        ("i", 2, "tsv", None, True, None, [make_encrypted_header(2, b"0")]),
        ("j", 2, "tsv", None, True, 2, [make_encrypted_header(2, b"-1")]),
        ("k", 2, "tsv", None, False, 2, [make_encrypted_header(2, b"0")]),
        ("l", 2, "tsv", None, False, None, [f"total_words:{MAX_INT64 + 1}"]),
        ("m", 2, "tsv", -1, False, None, ["total_words:0"]),
        ("n", 2, "tsv", None, False, None, [" total_words:0"]),
        ("o", 5, "csv", None, False, None, ["total_words:2", "restarted,2"]),
        (
            "o",
            4,
            "csv",
            None,
            True,
            3,
            [
                make_encrypted_header(3, b"8"),
                "before,8",
                make_encrypted_header(3, b"8"),
            ],
        ),
        ("o", 6, "tsv", None, False, None, ["total_words:1", "batch\t1"]),
    ]
    lines = [(77, 1, "unknown\t1")]
    for report_id, (*_, values) in enumerate(reports):
        lines += [
            (report_id, 1 + report_id % 3 + index + index // 3, value)
            for index, value in enumerate(values)
        ]
    return {
        "report_files": [
            (index, path, at(day), *rest)
            for index, (path, day, *rest, _) in enumerate(reports)
        ],
        "report_lines": lines[::-1],
    }


def _build_totals_tables():
    valid_token = encrypt(KEYS[2], b"42")
    noncanonical_token = valid_token[:-3] + chr(ord(valid_token[-3]) + 1) + "=="
    plaintexts = [
        b"0",
        b"007",
        b"%d" % MAX_INT64,
        b"%d" % MAX_INT64,
        b"%d" % (MAX_INT64 + 1),
    ]
    plaintexts += [b"", b"-1", b" 1", b"1\n", b"\xff"]
    corrupted_tokens = [
        None,
        "",
        "42",
        "====",
        valid_token[:-4],
        valid_token.rstrip("="),
        valid_token[:50] + " " + valid_token[50:],
        noncanonical_token,
    ]
    malformed_tokens = [
        encrypt(KEYS[2], b"1", version=0x81),
        encrypt(KEYS[2], b"1" * 16, pad=False),
        encrypt(KEYS[2], b"", pad=False),
    ]
    key_token_pairs = [
        *[
            (2, token)
            for token in (
                valid_token,
                f"\t{valid_token} \n",
                *corrupted_tokens,
                *malformed_tokens,
            )
        ],
        *[(3, encrypt(KEYS[3], plaintext)) for plaintext in plaintexts],
        *[(key_id, valid_token) for key_id in (None, 1, 4, 5, 6, 404)],
        (5, encrypt(KEYS[5], b"5")),
    ]
    encrypted_rows = [
        (index, key_id, at(index // 6, 23), token)
        for index, (key_id, token) in enumerate(key_token_pairs)
    ]
    totals = [
        (2, 7),
        (2, 7),
        (3, None),
        (3, -5),
        (5, 10**15 - 1),
        (5, 10**15),
        (5, MAX_INT64),
    ]
    totals += [(None, 1), (4, 1), (404, 1)]
    return {
        "sealed_totals": encrypted_rows + encrypted_rows[:3],
        "run_totals": [
            (index, key_id, at(0), total)
            for index, (key_id, total) in enumerate(totals)
        ],
        "report_keys": [
            (key_id, "label", key_text) for key_id, key_text in KEYS.items()
        ],
    }


def _build_small_tables():
    count_lines = [
        (index % 5, index % 2, index, value) for index, value in enumerate(COUNT_VALUES)
    ]
    word_lists = {
        "stop": ["The", " of ", "of", None, "", "the sea", "\tship"],
        "watch": ["WHALE", "whale ", None, "nowhere"],
    }
    return {
        "count_lines": count_lines + count_lines[:20],
        "word_lists": [
            (name, word) for name, words in word_lists.items() for word in words
        ],
        "job_configs": [
            (1, None, None, None, None, None, None, None),
            (2, "/007/", "/deep/er/", "top 3.txt", False, "A-Za-z'", 3, False),
            (3, "007", None, None, True, r"\p{L}\p{N}", 0, True),
            (4, "input_dir", None, None, False, r"a-z\t.-", -1, None),
            (5, "missing", None, None, None, None, 1, False),
            (-6, "input_dir", None, None, None, "", None, None),
            (7, "input_dir", None, None, None, "z-a", None, None),
        ],
    }
