"""Test strict readers, file round trips and the store. Data is synthetic, often deliberately malformed."""

import csv
import itertools
import random
from datetime import date, datetime
from pathlib import Path

import pytest

from tallyframe.jobs.app_events import PAYLOAD_SCHEMA
from tallyframe.operators.reshaping import flatten
from tallyframe.sources.delimited import (
    Field,
    DelimitedLayout,
    parse_delimited,
    read_csv,
    read_lines,
)
from tallyframe.sources.files import FORMATS, read_files, write_files
from tallyframe.sources.json_lines import parse_json_lines
from tallyframe.sources.store import Store
from tallyframe.sources.tables import SchemaError, validate_schema, schema_of
from tests.payloads import reference_flatten
from tests.support import assert_rows_equal, collect_rows, settings, table

ACCEPTED_JSON = {
    " { } \n": {},
    '{"Device":1,"device":{"OS":1,"app":null},"flags":null}': {},
    '{"device":{"os":"\\u0041\\n\\"\\\\\\ud83d\\ude42"}}': {"device_os": 'A\n"\\🙂'},
    '{"\\u0064evice":{"os":""}}': {"device_os": ""},
    '{"device":{"os":"a\u2028b\\/"}}': {"device_os": "a\u2028b/"},
    '{"device":7,"device":{"os":"last"}}': {"device_os": "last"},
    '{"device":{"os":"first"},"device":{}}': {},
    '{"latency_ms":5,"latency_ms":null}': {},
    '{"latency_ms":-9223372036854775808}': {"latency_ms": -(2**63)},
    '{"geo":{"lat":3,"lon":-1.5E2}}': {"geo_lat": 3.0, "geo_lon": -150.0},
    '{"flags":["a",null,"","[1]"]}': {"flags": ["a", None, "", "[1]"]},
    '{"flags":[],"end":"end"}': {"flags": []},
    '{"trace":"' + "x\\n" * 100_000 + '","latency_ms":1}': {"latency_ms": 1},
}
MALFORMED_JSON = [
    *(None, "", " ", "null", "5", '"{}"', "[]", "[{}]"),
    *("{} {}", "{},{}", "{}x", "{}]", '{},"end"]'),
    *(
        '{"a":1',
        '{"a":"cut',
        '{"a":1,}',
        "{'a':1}",
        "{a:1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":"\t"}',
    ),
    *('{"a":"\\x"}', '{"a":1}//', '{},{"end":"end"}]'),
]
MISTYPED_JSON = [
    *(
        '{"latency_ms":%s}' % v
        for v in ('"5"', "5.0", "5e0", "true", "[5]", '""', 2**63)
    ),
    *(
        '{"device":%s}' % v
        for v in ('"{}"', '""', "[]", '{"os":4}', '{"os":{}}', '{"app":1}')
    ),
    *('{"geo":{"lat":%s}}' % v for v in ('"1.5"', '"NaN"', "false")),
    *('{"flags":%s}' % v for v in ('"a"', '"[]"', "[1]", '[["a"]]', "{}")),
    '{"latency_ms":5,"latency_ms":"5"}',
]


def test_json_records_are_accepted_only_if_well_formed_and_well_typed(spark):
    lines = [*ACCEPTED_JSON, *MALFORMED_JSON, *MISTYPED_JSON]
    parsed_df = parse_json_lines(
        table(spark, "line string", lines), "line", PAYLOAD_SCHEMA
    )
    rows = (
        flatten(parsed_df.select("line", "accepted", "reason", "record.*"))
        .toArrow()
        .to_pylist()
    )
    assert len(rows) == len(lines)
    for row in rows:
        line = row.pop("line")
        accepted = row.pop("accepted")
        reason = row.pop("reason")
        assert accepted == (line in ACCEPTED_JSON) == (reason is None), line
        assert {k: v for k, v in row.items() if v is not None} == ACCEPTED_JSON.get(
            line, {}
        ), line


def test_fuzzed_json_parsing_matches_python_reference(spark):
    valid_json = '{"device":{"os":"a\\"b","app":{"build":40}},"geo":{"lat":-3.5},"flags":["x",null]}'
    tokens = [
        *'{}[]",:\\/ \n\t.-+eE019sé',
        "",
        "",
        "null",
        "true",
        '"os"',
        '"end"',
        '"geo":{},',
    ]
    rng, lines = random.Random(9), set()
    while len(lines) < 30_000:
        line = valid_json
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(line))
            line = (
                line[:pos]
                + rng.choice(tokens)
                + line[pos + rng.choice([0, 0, 1, 2, 4]) :]
            )
        lines.add(line)
    parsed_df = parse_json_lines(
        table(spark, "line string", lines), "line", PAYLOAD_SCHEMA
    )
    actual = flatten(parsed_df.filter("accepted").select("line", "record.*"))
    assert_rows_equal(
        actual,
        [(line, *leaves) for line in lines if (leaves := reference_flatten(line))],
    )


def test_parse_delimited_lines(spark):
    layout = DelimitedLayout(
        [Field("name", required=True), Field("n", lambda t: t.try_cast("int"))], "|"
    )
    long_field = 'x""' * 50_000
    expected = [
        (" a\\|1", None, " a\\", 1),
        ('"a|""b"""|""', None, 'a|"b"', None),
        (f'"{long_field}"|', None, 'x"' * 50_000, None),
        ('""|1', "name is empty", None, None),
        ("a|b", "n is not valid", None, None),
        ("a|1|", "expected 2 fields, found 3", None, None),
        ('"a" |1', "stray or unclosed quote", None, None),
        ('a|1|"', "stray or unclosed quote", None, None),
    ]
    lines_df = table(spark, "line string", [row[0] for row in expected])
    parsed_df = parse_delimited(lines_df, "line", layout)
    assert_rows_equal(parsed_df.select("line", "reason", "name", "n"), expected)


def test_parse_delimited_handles_all_short_quote_and_delimiter_combinations(spark):
    lines = [
        "".join(chars) for n in range(9) for chars in itertools.product('a";', repeat=n)
    ]
    texts = [line for line in lines if len(line) <= 7]
    decoded_fields = {'"' + text.replace('"', '""') + '"': text for text in texts}
    decoded_fields |= {"a" * n: "a" * n for n in range(8)}
    expected = [
        (
            line,
            decoded_fields[line[:pos]] or None,
            decoded_fields[line[pos + 1 :]] or None,
        )
        for line in lines
        for pos, character in enumerate(line)
        if character == ";"
        and line[:pos] in decoded_fields
        and line[pos + 1 :] in decoded_fields
    ]
    layout = DelimitedLayout([Field("x"), Field("y")], ";")
    parsed_df = parse_delimited(table(spark, "line string", lines), "line", layout)
    assert_rows_equal(parsed_df.filter("accepted").select("line", "x", "y"), expected)


def test_read_csv_applies_declared_schema(spark, tmp_path):
    (tmp_path / "days.csv").write_text("day;n\n31.12.2024;4\n\n2024-12-31;4\n;four\n")
    actual = read_csv(
        spark, str(tmp_path), DelimitedLayout.of("day date, n int", ";", "dd.MM.yyyy")
    )
    expected = [
        (2, None, date(2024, 12, 31), 4),
        (4, "day is not valid", None, None),
        (5, "n is not valid", None, None),
    ]
    assert_rows_equal(actual.select("line_no", "reason", "day", "n"), expected)


def test_read_csv_resolves_columns_from_each_file_header(spark, tmp_path):
    (tmp_path / "quoted.csv").write_bytes(
        b'\xef\xbb\xbf"a","b"\r\n1,"x\r\n\r\n""y"""\r\n2,""'
    )
    (tmp_path / "other.csv").write_bytes(b'\nb,note\n"a,b",\nshort\n"open,\n')
    layout = DelimitedLayout.of("a int, b string", keeps_empty_text=True)
    expected = [
        (2, None, 1, 'x\r\n\r\n"y"'),
        (5, None, 2, ""),
        (3, None, None, "a,b"),
        (4, "expected 2 fields, found 1", None, None),
        (5, "stray or unclosed quote", None, None),
    ]
    assert_rows_equal(
        read_csv(spark, str(tmp_path), layout).select("line_no", "reason", "a", "b"),
        expected,
    )
    positional_df = read_csv(spark, str(tmp_path / "quoted.csv"), layout, header=False)
    assert_rows_equal(positional_df.select("line_no", "a"), [(1, None), (2, 1), (5, 2)])


def test_read_csv_preserves_multiline_records_across_file_splits(
    spark, tmp_path, any_group_size
):
    texts = ["".join(chars) for chars in itertools.product('",\n\r\\é', repeat=3)]
    with open(tmp_path / "texts.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([("id", "text"), *enumerate(texts)])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        actual = read_csv(
            spark, str(tmp_path), DelimitedLayout.of("text string, id int")
        )
    assert_rows_equal(actual.select("id", "text"), list(enumerate(texts)))


def test_lines_are_numbered_across_files_and_file_splits(spark, tmp_path):
    files = {"a.csv": [f"line {i}" for i in range(900)], "b.csv": ["", "last"]}
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        actual = sorted(collect_rows(read_lines(spark, str(tmp_path))))
    expected_lines = [(name, line) for name, lines in files.items() for line in lines]
    assert actual == [
        (line_no, *entry) for line_no, entry in enumerate(expected_lines, 1)
    ]


@pytest.mark.parametrize("file_format", FORMATS)
def test_file_round_trip_preserves_special_characters(spark, tmp_path, file_format):
    alphabet = ['"', ",", "\\", "\n", "\r", " ", "\t", "#", "\0", "\ufeff", "🙂"]
    texts = [
        "".join(chars)
        for n in range(4)
        for chars in itertools.product(alphabet, repeat=n)
    ]
    times = itertools.cycle(
        [datetime(2024, 3, 10, 2, 30, 0, 1), datetime(1, 1, 1), None]
    )
    texts += ["NULL", "null", "\\N", None]
    rows = [(i, next(times), text) for i, text in enumerate(texts)]
    df = table(spark, "id int, at timestamp_ntz, text string", rows)
    path = str(tmp_path / "out")
    assert write_files(df, path, file_format) == len(rows)
    assert_rows_equal(read_files(spark, path, df.schema, file_format), rows)


def test_schema_error_lists_all_invalid_columns(spark):
    df = table(spark, "ride_id int, city string", [])
    with pytest.raises(
        SchemaError, match="ride_id is int, not bigint; column fare is absent"
    ):
        validate_schema(df, schema_of("rides", "ride_id", "city", "fare"))


def test_aborted_commit_leaves_tables_unchanged(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.read("numbers")
    with store.commit(run=1) as transaction:
        transaction.replace("numbers", spark.range(3))
    with pytest.raises(InterruptedError), store.commit(run=2) as transaction:
        transaction.replace("numbers", spark.range(50))
        assert store.read("numbers").count() == 3
        raise InterruptedError
    assert (store.read("numbers").count(), store.latest().progress) == (3, {"run": 1})
    (orphaned_dir,) = store.unused_folders()
    assert Path(orphaned_dir).is_dir() and orphaned_dir not in store.paths("numbers")


def test_replace_partitions_preserves_other_partitions(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    schema = "part string, v int"
    with store.commit() as transaction:
        rows = [("{a}*", 1), ("b", 2), (None, 3)]
        transaction.replace_partitions("t", table(spark, schema, rows), "part")
    previous_version = store.latest()
    with store.commit() as transaction:
        transaction.replace_partitions(
            "t", table(spark, schema, [("b", 20), ("c", 30)]), "part"
        )
    assert_rows_equal(store.read("t"), [("{a}*", 1), ("b", 20), ("c", 30), (None, 3)])
    assert len(set(store.paths("t")) & set(store.paths("t", previous_version))) == 2
    assert store.read("t", previous_version).count() == 3
    assert [Path(folder).name for folder in store.unused_folders()] == ["part=b"]


def test_upserts_are_compacted_when_delta_rows_exceed_base_rows(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    path_counts = []
    for start, end in [(0, 5), (3, 6), (6, 8), (7, 9), (0, 1)]:
        with store.commit() as transaction:
            transaction.upsert("t", spark.range(start, end), lambda df: df.distinct())
        path_counts.append(len(store.paths("t")))
    assert path_counts == [1, 2, 3, 1, 2] and store.latest().number == 5
    assert_rows_equal(store.read("t").distinct(), spark.range(9))


def test_second_concurrent_commit_is_rejected(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with pytest.raises(FileExistsError), store.commit(writer="slow"):
        with store.commit(writer="quick"):
            pass
    assert store.latest().progress == {"writer": "quick"}
