"""Builders for small test dumps. All comments, names and malformed lines are synthetic."""

import bz2
import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from threadmood.sources.dump import SCHEMAS

SECONDS_PER_DAY = 86_400
AUGUST_FIRST_TIMESTAMP = 1_470_009_600
INVALID_TIMESTAMP = 1_546_214_400
RATINGS_HEADER = "Input_id,labeldem,labelgop,labeldjt"

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
}
_RAW_FILES = {
    "comment_lines": "comments.json.bz2",
    "submission_lines": "submissions.json.bz2",
    "label_lines": "ratings.csv",
}
_FILLER_WORDS = (
    "the a mayor tax road well dont and is not, vote. café a_b (so) b".split()
)
_SENTIMENT_WORDS = {"1": ["great", "honest"], "-1": ["corrupt", "weak"], "0": ["today"]}
_FLAIRS = [
    None,
    "",
    "Texas",
    "Texas",
    "New York",
    "Alaska",
    "texas",
    " New  York",
    "TX",
    "Kansas",
]
_TITLES = [
    None,
    "",
    "plain",
    "plain",
    'a, "b" \\',
    "two\nlines ",
    "cr\rlf\r\n",
    " é😀",
    "�",
    "#",
]
_EDGE_CASE_BODIES = [
    None,
    "",
    "***",
    "[deleted]",
    "great /s",
    "&gt weak",
    "&gt; weak",
    "a\nb\n/s",
    "honest /s\r\n",
    "see [the road](https://example.org/a#b=c) today",
    "see http://example.org/x corrupt mayor, great",
    "great\rweak tax\tвот 😀",
]
_EDGE_CASE_LINES = [
    "",
    "   ",
    "<html>502</html>",
    '{"id": "cut", "body": "cut o',
    '{"body": "no id"}',
    '{"id": null}',
    '{"id": "twice"} {"id": "again"}',
    '[{"id": "listed"}]',
    "{'id': 'single quotes'}",
    '{"id": 7, "score": "hidden", "created_utc": "1470009600", "retrieved_on": 1.5}',
    '{"score": 99999999999, "id": "big", "extra": {"id": "inner"}, "title": "\\u00e9\\n"}',
]


def comment(name: str, body: str | None = "plain words", **overrides) -> dict:
    """Build a comment record, by default a top-level comment on submission ``s``."""
    links = {"link_id": "t3_s", "parent_id": "t3_s"}
    timestamps = {"created_utc": AUGUST_FIRST_TIMESTAMP, "retrieved_on": 1}
    return {"id": name, "body": body, "score": 1} | links | timestamps | overrides


def submission(name: str = "s", **overrides) -> dict:
    return {"id": name, "title": "a title", "score": 1, "retrieved_on": 1} | overrides


def lines(*records: dict | str) -> list[dict]:
    """Build a table of raw input lines. Dicts are serialized to JSON; strings are left as is."""
    raw_lines = [
        record if isinstance(record, str) else json.dumps(record) for record in records
    ]
    return [
        {"line_id": n, "file_name": "part", "line": line}
        for n, line in enumerate(raw_lines)
    ]


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    fields = [
        (column, _ARROW_TYPES[dtype])
        for column, dtype in map(str.split, SCHEMAS[name].split(","))
    ]
    return pa.Table.from_pylist(rows, pa.schema(fields))


def write_dump(folder: Path, **tables: list[dict]) -> str:
    """Write every dump table to Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_raw_file(path: Path, rows: list[dict]) -> None:
    """Write a table of lines as a raw input file, compressed if the suffix is ``.bz2``."""
    content = "".join(f"{row['line']}\n" for row in rows).encode()
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(bz2.compress(content) if path.suffix == ".bz2" else content)


def write_raw_files(folder: Path, dump_dir: str) -> str:
    """Export a dump's line tables as raw input files."""
    for table_name, file_name in _RAW_FILES.items():
        write_raw_file(
            folder / file_name,
            pq.read_table(f"{dump_dir}/{table_name}.parquet").to_pylist(),
        )
    return str(folder)


def make_classifier_tables() -> dict[str, list[dict]]:
    """Build classifier tables for two targets with weights and a third with intercepts only."""
    weights = {
        "": 0.31,
        "great": 1.13,
        "honest": 0.9,
        "corrupt": -1.21,
        "weak": -0.83,
        "a_b": 0.47,
    }
    weights |= {"the_mayor": 0.19, "is_a_b": -0.29, "the_a_b_b": 0.11, "unseen": 5.0}
    return {
        "saved_models": [
            {"target": target, "pos_intercept": -1.7, "neg_intercept": -1.23}
            for target in ("djt", "dem", "gop")
        ],
        "saved_weights": [
            {
                "term": term,
                "target": target,
                "pos_weight": sign * weight,
                "neg_weight": -weight / 2,
            }
            for target, sign in (("djt", 1), ("dem", -1), ("no model", 1))
            for term, weight in weights.items()
        ],
    }


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build tables with skewed thread and comment keys, nulls, duplicates, orphans and bad lines."""
    rng = random.Random(5)
    comments, ratings = [], []
    for index in range(400):
        stance = rng.choice(list(_SENTIMENT_WORDS))
        comments.append(_make_edge_case_comment(rng, index, stance))
        for _ in range(rng.choice([0, 1, 1, 1, 2, 3])):
            label_choices = [stance] * 8 + ["1", "0", "-1", None, " 1", "99"]
            labels = {
                f"label{target}": rng.choice(label_choices)
                for target in ("dem", "gop", "djt")
            }
            input_id = rng.choice([f"c{index}"] * 20 + [None, f"C{index}"])
            ratings.append({"input_id": input_id} | labels)
    updated_comments = [
        _make_edge_case_comment(rng, index, "0") | {"retrieved_on": 9}
        for index in range(0, 400, 19)
    ]
    hot_key_comment = comment(
        "hot", "great mayor", link_id="t3_s1", author_flair_text="Texas"
    )
    ratings += [{"input_id": "hot", "labeldjt": label} for label in ("1", "1", "0")]

    def make_submission(index: int, retrieved_on: int) -> dict:
        fields = {
            "title": _TITLES[index % 10],
            "score": rng.choice([None, -3, 0, 7, 900]),
        }
        return submission(f"s{index}", retrieved_on=retrieved_on, **fields)

    submissions = [make_submission(index, 5) for index in range(14)]
    raw_comments = [
        _make_edge_case_comment(rng, rng.randrange(460), "1")
        | {"retrieved_on": rng.choice([None, 5, 12])}
        for _ in range(120)
    ]
    return make_classifier_tables() | {
        "forum_comments": comments
        + updated_comments
        + comments[::25]
        + [hot_key_comment] * 20,
        "submissions": [
            *submissions,
            submissions[2],
            make_submission(0, 6),
            make_submission(3, 6) | {"title": "new"},
        ],
        "hand_labels": ratings,
        "rating_log": [
            rating
            | {
                "rating_id": n,
                "rater_id": rng.choice([None, 1, 1, 2, n]),
                "rated_utc": n,
            }
            for n, rating in enumerate(ratings)
        ],
        "comment_lines": lines(*raw_comments, *_EDGE_CASE_LINES, *raw_comments[:5]),
        "submission_lines": lines(
            make_submission(1, 8),
            make_submission(4, 2),
            make_submission(14, 8),
            *_EDGE_CASE_LINES,
        ),
        "label_lines": lines(
            RATINGS_HEADER, "c1,1,0,-1", "", "c2,1", 'c3,"a,""b",, 1,x', '"",,,'
        ),
        "state_outlines": [
            {
                "point_id": n,
                "region": region,
                "polygon_id": n,
                "lon": 1.5 * n,
                "lat": 2.0,
            }
            for n, region in enumerate(["texas", "texas", "new york", "ohio", "Texas"])
        ],
        "contractions": [
            {"plain": "dont", "restored": "don't"},
            {"plain": "well", "restored": "we'll"},
        ],
    }


def _make_edge_case_comment(rng: random.Random, index: int, stance: str) -> dict:
    words = rng.choices(_FILLER_WORDS, k=rng.randrange(12)) + [
        rng.choice(_SENTIMENT_WORDS[stance])
    ]
    link_id = rng.choice(
        ["t3_s0", f"t3_s{rng.randrange(16)}", f"t3_s{rng.randrange(16)}"]
    )
    created_utc = (
        AUGUST_FIRST_TIMESTAMP
        + rng.randrange(100) * SECONDS_PER_DAY
        + rng.choice([0, SECONDS_PER_DAY - 1])
    )
    parent_ids = (
        [f"t1_c{index - 1}"] * 24
        + [link_id] * 4
        + [None, "x", f"t1_c{index}", "t1_gone"]
    )
    return {
        "id": f"c{index}",
        "link_id": rng.choice([link_id] * 40 + [None, "", "s0", "é😀_s2"]),
        "parent_id": rng.choice(parent_ids),
        "author": rng.choice(
            [None, "", "[deleted]", "busy", f"user{rng.randrange(40)}"]
        ),
        "author_flair_text": rng.choice(_FLAIRS),
        "body": (
            rng.choice(_EDGE_CASE_BODIES)
            if rng.random() < 0.2
            else " ".join(words).capitalize()
        ),
        "score": rng.choice([None, -2, 0, 1, 1, 5, 2**31 - 1]),
        "created_utc": rng.choice([created_utc] * 30 + [None, INVALID_TIMESTAMP]),
        "retrieved_on": 5,
    }
