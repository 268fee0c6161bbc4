"""Loading of CSV exports; the files are made up here."""

import math
import os
import tempfile
from datetime import datetime

import pytest

from wattwise.sources.csv_exports import CsvTable

SCHEMA = "id long, load double, status string, at timestamp_ntz"


def export(folder, name, *lines, head="id,load,status,at"):
    with open(f"{folder}/{name}", "w", newline="") as file:
        file.write("\n".join([head, *lines]) + "\n")
    return f"file:{folder}/{name}"


def test_files_load_once_and_broken_records_are_kept(spark):
    from pyspark.sql.types import StructType

    folder = tempfile.mkdtemp(prefix="exports-")
    os.mkdir(f"{folder}/b")
    table = CsvTable(spark, f"{folder}/table", StructType.fromDDL(SCHEMA))
    odd = ' a, "b" \\ \\n\r\nnew line '
    one = export(folder, "2024-01.csv", '1,1.5,"' + odd.replace('"', '""') + '",2024-03-10T02:30:00.123456', '2,NaN,"",2024-01-01T00:00:00', "3,2.5", "4,,,2024-01-01T00:00:00", "5,x,,2024-01-01T00:00:00")
    assert table.add([one, one.removeprefix("file:")]) == [one] and table.add([one]) == []
    two = export(folder, "b/2024 01+%.csv", "6,0.0,b,2024-02-01T00:00:00.5", "7,0.0,b")
    assert table.add([two, one]) == [two] and table.add([one, two]) == []
    rows = {r.id: r for r in table.records().collect()}
    assert sorted(rows) == [1, 2, 4, 6]
    assert (rows[1].status, rows[1].at) == (odd, datetime(2024, 3, 10, 2, 30, 0, 123456))
    assert math.isnan(rows[2].load) and rows[2].status == "" and rows[4].load is None and rows[4].status is None
    assert sorted((r.text.strip(), r.file) for r in table.quarantine().collect()) == [("3,2.5", one), ("5,x,,2024-01-01T00:00:00", one), ("7,0.0,b", two)]
    with pytest.raises(Exception, match="header"):
        table.add([export(folder, "2024-03.csv", "8,1.0,2024-03-01T00:00:00", head="id,load,at")])
    assert table.records().count() == 4
