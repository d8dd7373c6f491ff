"""File readers on small made-up files."""

import os
import tempfile

import pytest

from tablewright.sources import files


@pytest.fixture(scope="module")
def folder():
    # Made-up files for the readers.
    root = tempfile.mkdtemp(prefix="tablewright-files-")
    with open(os.path.join(root, "a.txt"), "w") as f:
        f.write("first line\nsecond line\n")
    with open(os.path.join(root, "b.txt"), "w") as f:
        f.write("")
    json_dir = os.path.join(root, "json")
    os.makedirs(json_dir)
    with open(os.path.join(json_dir, "cars.json"), "w") as f:
        f.write('{"Name": "a", "Horsepower": 130}\n{"Name": "b", "Horsepower": "fast"}\n{\'Name\': \'c\'}\n')
    return root


def test_whole_files_and_lines(spark, folder):
    whole = files.read_whole_files(spark, os.path.join(folder, "*.txt")).collect()
    assert [(os.path.basename(r.path), r.content) for r in whole] == [("a.txt", "first line\nsecond line\n")]
    lines = sorted(r.value for r in files.read_text_lines(spark, os.path.join(folder, "*.txt")).collect())
    assert lines == ["first line", "second line"]


def test_json_files(spark, folder):
    path = os.path.join(folder, "json")
    inferred = files.read_json_files(spark, path)
    assert inferred.count() == 3 and "Name" in inferred.columns
    declared = sorted((r.Name, r.Horsepower) for r in files.read_json_files(spark, path, "Name string, Horsepower bigint").collect())
    assert declared[0] == ("a", 130) and declared[2] == ("c", None)
    with pytest.raises(Exception):
        files.read_json_files(spark, path, "Name string, Horsepower bigint", failfast=True).collect()
