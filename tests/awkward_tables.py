"""Small edge-case test tables. All texts, URLs and malformed files are synthetic."""

import math
import shutil
from datetime import UTC, datetime, timedelta
from itertools import cycle, product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TEXTS = [
    None,
    "",
    " ",
    "\n",
    "NA",
    "null",
    "123 !!! 4",
    "a",
    "brum",
    "brum brum brum brum",
    "Brum PLO, tre; a da\r\nplo\rtre\tbrum",
    'He said "brum, plo" and left\\',
    '"',
    "  padded plo  ",
    "see HTTPS://news.example/a?b=1 now awww.nice\xa0day http:// x",
    '<a href="http://x.example">plo</a> tre <b\nc> da <i\rj> brum 1 < 2 > 0',
    "www.x.example\x1fplo &amp; tre",
    "Café über cafe\u0301 straße \N{KELVIN SIGN}elvin x² under_score",
    "Привет мир 人一 😀 plo\u200btre bru\xadm\u3000da\u2028mo",
    "plo [SEP] tre[MASK]da [sep] [PAD] \ufffd\x00\x0b\x85",
    "b" * 101 + " " + "a" * 100,
    "brum plo tre da mo " * 400,
    "zzqqx qqzzx",
    "#not a comment, plo",
    "text",
]
VERDICTS = [
    *[
        "0",
        "1",
        "fake",
        "TRUE",
        " Real ",
        "False",
        "1.00",
        "0.0",
        "true",
        "FAKE",
        "1",
        "0",
    ],
    *[
        None,
        "",
        "n/a",
        " ",
        "2",
        "-1",
        "1.9",
        "1.",
        "01",
        "half-true",
        "fa\N{KELVIN SIGN}e",
    ],
    *["1\n", "\ttrue", "+1"],
]
UPLOADS = [
    'text,label\n"a ""q"", b\nline2",1\n"back\\",0\nNA,1\n"",0\n  pad  ,1\n',
    '\ufefflabel,text\r\nfake,"kept\r\nas is"\r\n\r\ntrue,no final line end',
    "id,text,label,subject\n1,short,0\n2,long,1,s,extra\n3,empty extra,1,s,\n4\n",
    'text,label,text\nfirst,1,second\n"NULL",real,x\n   \n""\n',
    '"text","label"\nmixed,0\r\nends,1\nsame,1\nsame,1\nsame,1\nodd,maybe\ntext,label\n',
    "text,rating\nno label column,3\n",
    "Text,Label\nwrong case,1\n",
    "text,label",
    "\n\ntext,label\nafter empty lines,0\n",
    "",
    "\ufeff",
    'text,label\n"' + 'long ""field"", ' * 20_000 + '",1\n',
]
VECTOR_VALUES = " ".join(["0.5", "-1e-3", "+2.", ".25", "7"] * 20)
VECTOR_LINES = [
    "12 100",
    "",
    "   ",
    f"word {VECTOR_VALUES}",
    f"word {VECTOR_VALUES.replace('7', '8')}",
    f"Word {VECTOR_VALUES}   ",
    f"null {VECTOR_VALUES}",
    f'"a,\xa0b {VECTOR_VALUES}',
    f" {VECTOR_VALUES}",
    f"cut {VECTOR_VALUES[:50]}",
    f"cut {VECTOR_VALUES}",
    f"extra {VECTOR_VALUES} 1",
    *(
        f"bad{i} {VECTOR_VALUES[:-1]}{last_value}"
        for i, last_value in enumerate(["nan", "1e39", "1f", "0x1", "7\n"])
    ),
]
LOGITS = [
    *[
        [0.0, 1.0],
        [1.0, 0.0],
        [0.5, 0.5],
        [0.0, -0.0],
        [-3e38, 3e38],
        [900.0, -900.0],
        [0.1, 0.3],
    ],
    *[None, [], [1.0], [1.0, 2.0, 3.0], [None, 1.0], [math.nan, 0.0], [0.0, math.inf]],
]

_LARGE_ID = 2**62
_MIDNIGHT = datetime(2025, 3, 8, tzinfo=UTC)
_TIMESTAMPS = [
    _MIDNIGHT + timedelta(days=d, microseconds=m) for d in (0, 7, -3) for m in (0, -1)
]


def _add_ids(rows, first=_LARGE_ID):
    return [(first + 3 * index, *row) for index, row in enumerate(rows)]


def _cycle_rows(*columns, count):
    return [row for _, row in zip(range(count), zip(*map(cycle, columns)))]


_REQUESTS = _add_ids(
    _cycle_rows(
        [7, 7, None, _LARGE_ID],
        ["tfidf", "bert", None, "BERT", "tfidf ", "bert", "glove"],
        TEXTS,
        [*_TIMESTAMPS[::2], None, datetime(1969, 12, 31, 23, tzinfo=UTC)],
        _TIMESTAMPS,
        count=100,
    )
)

ROWS = {
    "corpus_splits": _add_ids(
        _cycle_rows(
            ["train", "val", "train", "test", "train", "Train", "test"],
            TEXTS,
            [0, 1, 1, 0, 1, 0, 2, 0, 1, 1, 0],
            [7, 7, None, -1],
            count=175,
        ),
        first=-30,
    ),
    "fake_articles": _add_ids(
        _cycle_rows(TEXTS[3:], TEXTS, ["rumour", None], ["junk"], count=40)
    ),
    "real_articles": _add_ids(
        _cycle_rows([None], ["world", "N/A"], TEXTS, TEXTS[::-1], [7], count=33)
    ),
    "labelled_claims": _add_ids(
        _cycle_rows(
            [1, 1, 2, None, 1, 3, 4],
            TEXTS[1:],
            [5, None],
            TEXTS,
            VERDICTS,
            [*_TIMESTAMPS, None, None],
            count=190,
        )
    ),
    "upload_files": _add_ids(
        [(_MIDNIGHT, content) for content in [*UPLOADS, UPLOADS[0]]]
    ),
    "score_requests": _REQUESTS + _REQUESTS[::3] + [_REQUESTS[8]] * 60,
    "eval_logits": _add_ids(
        [
            *product(
                ["a", "A", "", "é/=%41 +"], ["val", "test"], [0, 1, 1, 2, None], LOGITS
            ),
            *product(["only real"], ["test"], [1], LOGITS),
            *product(["unusable"], ["val"], [0], LOGITS[7:]),
        ]
    ),
    "vector_lines": _add_ids([(line,) for line in VECTOR_LINES], first=1)[::-1],
    "documents": _add_ids(_cycle_rows(TEXTS, [None], [None], [None], count=75)),
    "labels": _add_ids(_cycle_rows([1, 1, 0, None, 1, 2], [0], count=90)),
    "pages": _add_ids([(None, text) for text in TEXTS]),
}
MODEL_TABLES = ("word_vectors", "subword_vocab", "saved_terms", "saved_models")


def write(folder: Path, like: str, **row_overrides) -> str:
    """Write the test tables using the schemas in directory ``like``, and copy its model tables."""
    for name in MODEL_TABLES:
        shutil.copyfile(f"{like}/{name}.parquet", folder / f"{name}.parquet")
    for name, rows in {**ROWS, **row_overrides}.items():
        schema = pq.read_schema(f"{like}/{name}.parquet")
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)
