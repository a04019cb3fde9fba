"""Test reading archives as a table of members. All archive corruption is synthetic."""

import hashlib
import zipfile

import pytest
from pyspark.sql.functions import col, spark_partition_id

from opslake.sources import archive_table
from opslake.sources.archive_table import ArchiveTable
from tests.support import (
    assert_same_rows,
    make_table_df,
    get_physical_plan,
    to_tuples,
    upload,
    make_zip,
)


@pytest.fixture(params=["folder", "uploads"])
def table_of(request, spark, tmp_path):
    """Return a factory that builds a file- or row-backed ArchiveTable from ``{key: content}``."""

    def build_table(archives, **options):
        if request.param == "uploads":
            rows = [upload(key, content) for key, content in archives.items()]
            return ArchiveTable.of_uploads(
                make_table_df(spark, "stored_files", rows), **options
            )
        for key, content in archives.items():
            (tmp_path / "in" / key).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / "in" / key).write_bytes(content)
        return ArchiveTable.of_folder(spark, str(tmp_path / "in"), **options)

    return build_table


def test_corrupt_member_or_archive_does_not_affect_other_rows(table_of):
    members = [
        ("d/", ""),
        ("../a", "one"),
        ("../a", "two"),
        ("bad", "three"),
        ("skipped", "three"),
    ]
    bad_crc_zip = make_zip(*members, compression=zipfile.ZIP_STORED).replace(
        b"three", b"thr3e"
    )
    corrupted = {}
    for method in (zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA):
        valid_zip = make_zip(
            ("x", str(list(range(300)))), ("y", "fine"), compression=method
        )
        corrupted[f"d/{method}.XLSX"] = valid_zip[:45] + b"\xff" * 20 + valid_zip[65:]
    rejected = {
        "cut.zip": bad_crc_zip[:-30],
        "empty.zip": b"",
        "large.zip": bad_crc_zip * 10,
    }
    edge_cases = {
        "_a.zip": bad_crc_zip,
        "none.zip": make_zip(),
        "headless.zip": b"XX" + make_zip(("x", ""))[2:],
    }
    table = table_of(corrupted | rejected | edge_cases, max_bytes=3000)

    members_df = table.members(col("member_name") != "skipped", with_content=True)
    member_outcomes = [
        ("read", b""),
        ("read", b"one"),
        ("read", b"two"),
        ("damaged", None),
        ("listed", None),
    ]
    expected = [
        ("_a.zip", member_no, *row) for member_no, row in enumerate(member_outcomes, 1)
    ]
    expected += [(key, 1, "damaged", None) for key in [*corrupted, "headless.zip"]]
    expected += [(key, 2, "read", b"fine") for key in corrupted]
    assert_same_rows(
        members_df.select("object_key", "member_no", "outcome", "content"), expected
    )
    assert dict(to_tuples(table.refused(), "object_key", "problem")) == {
        "cut.zip": "unreadable",
        "empty.zip": "unreadable",
        "large.zip": "too_large",
    }


def test_splits_archive_across_tasks_and_extracts_only_matching_members(
    table_of, tmp_path, monkeypatch
):
    marker_dir = tmp_path / "unpacked"
    original_unpack = archive_table._unpack
    marker_dir.mkdir()

    def unpack_spy(archive, member, with_content):
        (marker_dir / str(member["member_bytes"])).touch()
        return original_unpack(archive, member, with_content)

    monkeypatch.setattr(archive_table, "_unpack", unpack_spy)
    table = table_of({"a.zip": make_zip(*((f"{n}.txt", "x" * n) for n in range(100)))})
    members_df = table.members(split_bytes=200)
    assert "EvalPython" not in get_physical_plan(
        members_df.select("member_name", "member_bytes")
    )

    filtered_df = members_df.filter("member_name LIKE '%7.txt' OR member_bytes > 97")
    actual = to_tuples(
        filtered_df.select("member_bytes", "member_md5", spark_partition_id())
    )
    sizes = [*range(7, 100, 10), 98, 99]
    assert dict(row[:2] for row in actual) == {
        n: hashlib.md5(b"x" * n).hexdigest() for n in sizes
    }
    assert len({partition_id for *_, partition_id in actual}) > 2
    assert sorted(int(path.name) for path in marker_dir.iterdir()) == sizes
