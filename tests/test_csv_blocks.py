"""Large CSV files read in blocks give the rows of the same files read whole."""

import random

import pytest

from sluice.sources.csv_text import open_after, records_of
from sluice.sources.files import FileFeed, read_csv_by_header


def made_up_csv(rng: random.Random, records: int, end: str) -> str:
    """Records with quotes, doubled quotes, delimiters and line breaks in all sorts of places."""
    plain = lambda: "".join(rng.choice(["a", "b", " ", "é", "\"", "\r", "12"]) for _ in range(rng.randrange(5))).lstrip("\"").rstrip("\r")
    quoted = lambda: "\"" + "".join(rng.choice(["a", ",", "\n", "\"\"", "\r\n", "x\ny", " "]) for _ in range(rng.randrange(9))) + "\""
    record = lambda: ",".join(rng.choice([plain, plain, quoted])() for _ in range(rng.choice([3, 3, 3, 1, 5])))
    return end.join(["", "a,B,c", *(record() for _ in range(records)), ""])


def test_a_field_is_open_after_a_line():
    for line, outside, inside in [("a,b", False, True), ('a,"b', True, False), ('"a"', False, False), ('a"b,c"d', False, False), ('""', False, True), ('"",""', False, True), ('","', False, True), ('a"",b', False, True)]:
        assert (open_after(line, False), open_after(line, True)) == (outside, inside), line
    assert list(records_of(['x"', "y", '"a', 'b"', '"c'], True)) == [('x"', True), ("y", True), ('"a\nb"', True), ('"c', False)]


@pytest.mark.parametrize("cut", [250, 1500])
def test_blocks_give_the_rows_of_whole_files(spark, tmp_dir, cut):
    rng, paths = random.Random(cut), []
    texts = [made_up_csv(rng, 100, end) for end in ("\n", "\r\n")]
    texts += ['\ufeffa,b\n1,"' + "long\n" * 400 + '"\n2,x\n', "a,b\n", "", "\n\n", 'a,b\n1,2\n3,"not closed\n4,5']
    for n, text in enumerate(texts):
        paths.append(f"{tmp_dir}/f{n}.csv")
        with open(paths[-1], "w", encoding="utf-8", newline="") as f:
            f.write(text)
    kept = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    expected = read_csv_by_header(spark, paths, FileFeed("whole", tmp_dir)).collect()
    try:
        for name in kept:
            spark.conf.set(name, str(cut))
        rows = read_csv_by_header(spark, paths, FileFeed("blocks", tmp_dir, whole_bytes=0)).collect()
    finally:
        for name, value in kept.items():
            spark.conf.set(name, value)
    named = lambda rows: sorted(({**r.asDict(), "_path": r["_path"].rsplit("/", 1)[1]} for r in rows), key=lambda r: (r["_path"], r["line_no"]))
    assert len(expected) > 150 and named(rows) == named(expected)
