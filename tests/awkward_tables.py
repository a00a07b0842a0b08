"""Small synthetic datasets for every table, covering edge cases and deliberately malformed input."""

from tests.helpers import utc_timestamp

EIGHT_WORDS = ["zip", "00", "ka", "lo", "mi", "nu", "po", "ra"]
# These two names sort in opposite orders by code point and by UTF-16 code unit.
WIDE_NAME, ASTRAL_NAME = "ｅ.txt", "𠀡.txt"
LONG_WORD = "lo" * 60
# Names the line formats could misparse: as an exponent, as a name and a score, and as a name without a score.
EDGE_CASE_FILE_NAMES = ("scan-1e", "report 7", "my notes.txt")
OLD, NEW = 1_700_000_000_000, 1_730_000_000_000

CORPUS_FILES = [
    (
        "a.txt",
        "web",
        utc_timestamp("2024-03-31T23:30"),
        "x",
        "zip zip 00 data zipper ka lo mi nu po ra",
    ),
    (
        "b.txt",
        "web",
        utc_timestamp("2024-04-01T00:00"),
        "y",
        "\ufeffZip, 00\r\n00 00! 0 zip_00",
    ),
    (WIDE_NAME, None, utc_timestamp("2024-05-01T00:00"), None, "zip 00 zip 00 zip"),
    (ASTRAL_NAME, None, utc_timestamp("2024-05-01T00:00"), "x", "zip 00 zip 00 zip"),
    (
        "doc-1",
        "(none)",
        utc_timestamp("2024-11-01T00:00"),
        "y",
        "00 one two three four five six seven zip eight nine zip ten 00",
    ),
    ("with space", "all", utc_timestamp("1969-12-31T23:59"), "x", "zip 00 onlyhere"),
    (
        "com,ma",
        "mail",
        utc_timestamp("2024-10-01T00:00"),
        "z",
        "ra po nu mi lo ka 00 zip",
    ),
    (
        "50%2B+ [x]*.gz",
        "mail",
        utc_timestamp("2024-12-01T00:00"),
        None,
        "Für cafe\u0301 СЛОВО 𠀡𠁅 ½ straße",
    ),
    (
        "_hidden=1",
        "mail",
        utc_timestamp("2024-02-01T00:00"),
        "y",
        f"spelling spellings spellinks smelling {LONG_WORD}",
    ),
    (
        ".hidden",
        "mail",
        utc_timestamp("2024-02-01T00:00"),
        "y",
        f"spellings spellin spelli spelling1 spéllinks {LONG_WORD}x",
    ),
    ("n" * 255, "web", utc_timestamp("2024-02-01T00:00"), "x", "data zipper zipper zi"),
    ("line\u2028end", "web", utc_timestamp("2024-01-01T00:00"), "x", "zip 00 data"),
    ("scan-1e", "web", utc_timestamp("2024-01-01T00:00"), "x", "zip zip 00"),
    ("empty", "void", utc_timestamp("2024-12-31T00:00"), "x", ""),
    ("null", "void", utc_timestamp("2024-12-31T00:00"), None, None),
    ("wordless", "web", utc_timestamp("2024-12-31T00:00"), None, "... 📎 --"),
]

CORPUS_CHANGES = [
    (
        1,
        "a.txt",
        False,
        utc_timestamp("2025-01-01T10:00"),
        utc_timestamp("2025-01-05T00:00"),
        "zip 00 newest",
    ),
    (
        2,
        "a.txt",
        False,
        utc_timestamp("2025-01-01T09:00"),
        utc_timestamp("2025-01-06T00:00"),
        "overtaken zip",
    ),
    (
        3,
        "b.txt",
        False,
        utc_timestamp("2025-01-02T00:00"),
        utc_timestamp("2025-01-02T00:00"),
        "zip 00 data",
    ),
    (
        4,
        "b.txt",
        True,
        utc_timestamp("2025-01-02T00:00"),
        utc_timestamp("2025-01-02T00:00"),
        "zip 00 of a removed file",
    ),
    (
        5,
        "unknown",
        True,
        utc_timestamp("2025-01-02T00:00"),
        utc_timestamp("2025-01-02T00:00"),
        None,
    ),
    (
        6,
        "back",
        True,
        utc_timestamp("2025-01-02T00:00"),
        utc_timestamp("2025-01-09T00:00"),
        None,
    ),
    (
        7,
        "back",
        False,
        utc_timestamp("2025-01-03T00:00"),
        utc_timestamp("2025-01-03T00:00"),
        "00 zip zip",
    ),
    (
        7,
        "back",
        False,
        utc_timestamp("2025-01-03T00:00"),
        utc_timestamp("2025-01-03T00:00"),
        "00 zip zip",
    ),
    (
        8,
        "doc-1",
        False,
        utc_timestamp("2020-01-01T00:00"),
        utc_timestamp("2025-01-03T00:00"),
        None,
    ),
]

INDEX_LINES = [
    (OLD, "zip\ta-1,b-2,doc-1-3,tiny-5.0E-4,zero-0,a-4,b-1e1,--7,4"),
    (OLD, "zip\ta-1,b-2,doc-1-3,tiny-5.0E-4,zero-0,a-4,b-1e1,--7,4"),
    (OLD, "zip\tZ-9,1"),
    (OLD, "zip\tz-x,1"),
    (
        OLD,
        f"  00 \f a-1,zero-0,tiny-1e-300,{WIDE_NAME}-2,{ASTRAL_NAME}-2,2.0,,  ignored,1",
    ),
    (OLD, "\ta-3,1"),
    (OLD, "Zip\t3"),
    (OLD, "odd\ta\u2028b-1,x\x0by-2,2"),
    (OLD, ""),
    (OLD, " \t"),
    *(
        (OLD, f"bad\t{payload}")
        for payload in ("a-1,0", "a-1,NaN", "a-1,1e999", "a-1,-1", ",,", "a-1")
    ),
    *(
        (OLD, f"bad\t{payload}")
        for payload in (
            "a,1",
            "-1,1",
            "a-1e999,1",
            "a-1,,1",
            ",1",
            "a-1.,1",
            "a-1\u2028,1",
        )
    ),
    (OLD, "zip"),
    (OLD, "zip"),
    (NEW, f"zip\t{WIDE_NAME}-1,{ASTRAL_NAME}-1,a-2,2000"),
    (NEW, "7"),
    (OLD - 5, "00\tlate-1,a-9,1"),
    (NEW + 5, ""),
]

RESULT_LINES = [
    *(
        (1, line)
        for line in (
            "a\t1.0",
            "a\t1.0",
            "a\t0.5",
            "a\tjunk",
            " b 1.75 extra",
            "my-file\t1.0",
            "zero\t0.0",
        )
    ),
    *(
        (1, line)
        for line in (
            "tiny\t5.0E-4",
            f"{ASTRAL_NAME}\t2",
            f"{WIDE_NAME}\t2",
            "c\t10",
            "c\t9",
        )
    ),
    *((2, line) for line in ("a\tNaN", "b\tInfinity", "c\t-1", "d", "e\t1e999")),
    (3, ""),
    (4, "a\t3"),
]

TERM_CELLS = [
    *(
        ("zip", "tf", name, "1", OLD)
        for name in ("a", "b", "junk", "null", WIDE_NAME, ASTRAL_NAME, "com,ma", "")
    ),
    *(
        ("00", "tf", name, "2", OLD)
        for name in ("a", "b", "junk", "null", WIDE_NAME, ASTRAL_NAME, "zero")
    ),
    *((word, "tf", "a", "3", OLD + 3_600_000) for word in EIGHT_WORDS[2:]),
    *((word, "df", "value", str(3 + 2 * i), OLD) for i, word in enumerate(EIGHT_WORDS)),
    ("zip", "tf", "a", "1", OLD),
    ("zip", "tf", "b", "10", NEW),
    ("zip", "tf", "b", "9", NEW),
    ("zip", "tf", "b", None, NEW),
    ("zip", "tf", "junk", " 3", NEW),
    ("zip", "tf", "null", None, NEW),
    ("zip", "tf", "zero", "0", NEW),
    ("zip", "df", "other", "99", NEW),
    ("zip", "meta", "a", "note", NEW),
    (" ", "tf", "a", "5.0E-4", OLD),
    (" ", "df", "value", "1.0", OLD),
    ("two words", "tf", "a", "1", OLD),
    ("two words", "df", "value", "1", OLD),
    ("слово", "tf", "value", "1", OLD),
    ("слово", "df", "value", "1", OLD),
    ("nodf", "tf", "a", "1", OLD),
    ("zerodf", "tf", "a", "1", OLD),
    ("zerodf", "df", "value", "1", OLD),
    ("zerodf", "df", "value", "0", NEW),
    ("onlydf", "df", "value", "x", OLD),
    ("onlymeta", "meta", "value", "1", OLD),
]

TERM_ROWS = [
    (
        "zip",
        OLD,
        "3",
        [
            ("a", "1"),
            ("b", "1"),
            ("null", "1"),
            None,
            (None, "1"),
            (WIDE_NAME, "1"),
            (ASTRAL_NAME, "1"),
        ],
    ),
    (
        "zip",
        NEW + 9,
        None,
        [("b", "10"), ("b", "9"), ("b", None), ("null", None), ("only", "1")],
    ),
    ("00", OLD, "10", [("a", "2"), ("b", "2.0"), (WIDE_NAME, "2"), (ASTRAL_NAME, "2")]),
    ("00", OLD, "9", None),
    (" ", OLD, "1.0", [("a", "5.0E-4")]),
    ("nodf", OLD, None, [("a", "1")]),
    ("baddf", OLD, "NaN", [("a", "1")]),
    ("bare", OLD, "1", []),
    ("nothing", OLD, None, None),
]

TERM_LISTS = [
    ["zip", "00"],
    ["00", None, "zip", "00"],
    ["zip"],
    ["zip", "zip"],
    EIGHT_WORDS,
    EIGHT_WORDS[2:5],
    ["zip", "unheard"],
    ["Zip"],
    ["zip 00"],
    ["zi", "zip", "", "0"],
    ["zip", "слово"],
    ["сло", "𠀡𠁅", "x"],
    [" "],
    [None],
    [],
    None,
]

SEARCH_REQUESTS = 2 * [
    (
        10 * terms_idx + backend_idx,
        utc_timestamp(f"2025-01-01T0{backend_idx}:{terms_idx * 3:02d}"),
        utc_timestamp("2025-01-09T00:00"),
        backend,
        terms,
    )
    for terms_idx, terms in enumerate(TERM_LISTS)
    for backend_idx, backend in enumerate(["hbase", "cassandra", "HBase", None])
]

EXCLUDED_TERMS = [["data"], [None], ["zip"], [], ["zipper", "zipper"], *[None] * 11]

EDGE_CASE_TABLES = {
    "corpus_files": CORPUS_FILES,
    "corpus_changes": CORPUS_CHANGES,
    "documents": [
        (10, "thble thing"),
        (9, "Thing, THBLE"),
        (3, "things thble"),
        (4, None),
    ],
    "index_lines": INDEX_LINES,
    "result_lines": RESULT_LINES,
    "term_cells": TERM_CELLS,
    "term_rows": TERM_ROWS,
    "withdrawn_files": [
        ("b", OLD),
        ("b", OLD - 1),
        ("b", OLD),
        ("junk", NEW),
        ("value", NEW),
        ("stranger", NEW),
    ],
    "search_requests": SEARCH_REQUESTS,
    "saved_searches": [
        (3 * i, *term_lists)
        for i, term_lists in enumerate(zip(TERM_LISTS, EXCLUDED_TERMS, strict=True))
    ],
    "judgments": [
        *(
            (0, name, grade)
            for name, grade in [
                ("a.txt", 3),
                ("a.txt", 1),
                ("b.txt", 0),
                ("gone", 2),
                ("doc-1", None),
            ]
        ),
        *(
            (9, name, grade)
            for name, grade in [("a.txt", 2), ("a.txt", 2), ("null", 0), (WIDE_NAME, 3)]
        ),
        (6, "b.txt", 1),
        (18, "a.txt", 3),
        (999, "a.txt", 3),
    ],
}
