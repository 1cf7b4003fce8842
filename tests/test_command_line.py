"""End-to-end CLI tests, from files on disk to saved results. All crime reports are synthetic."""

import pytest

from blotter.catalogue import JOBS
from blotter.cli import main
from blotter.plans.reports import duckdb_sql as reports_sql
from blotter.sources import schemas
from blotter.sources.data_folder import CRIME_TABLES, DataFolder
from blotter.sources.readers import dataset_name
from tests.support import assert_matches_sql, assert_rows, fetch_sql_rows, write_lines

KM_PER_DEGREE = 110.574388558


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_command(*args):
        result_path = f"{tmp_path_factory.mktemp('command')}/result"
        main([*map(str, args), "--save", result_path])
        return spark.read.parquet(result_path)

    return run_command


@pytest.fixture
def crime_files(tmp_path):
    old = write_lines(
        tmp_path / "old.csv",
        "DR_NO,DATE OCC,TIME OCC,AREA ,Premis Desc,Weapon Used Cd,LAT,LON",
        "1,01/08/2010 12:00:00 AM,0830,01,STREET,102,1.0,10.0",
        '2,01/09/2010 12:00:00 AM,2200,01,"""THE"" BAR, UPSTAIRS",102,0,0',
        "3,02/09/2010 12:00:00 AM,0005,02,STREET,,1.0,10.0",
    )
    new = write_lines(
        tmp_path / "new.csv",
        "DR_NO,DATE OCC,TIME OCC,AREA,Premis Desc,Weapon Used Cd,LAT,LON",
        "4,02/10/2010 12:00:00 AM,UNK,1,STREET,115,0,10.0",
        "5,03/01/2020 12:00:00 AM,830,N/A,STREET,NONE,1.0,10.0",
    )
    return [old, new]


@pytest.fixture
def station_file(tmp_path):
    return write_lines(
        tmp_path / "stations.csv", "X,Y,FID,DIVISION,PREC", '10.0,0.0,1,"CENTRE, OLD",1'
    )


@pytest.mark.parametrize("converted", [False, True])
def test_standard_reports_from_csv_and_parquet(
    run, tmp_path, crime_files, station_file, converted
):
    if converted:
        run("convert", *crime_files, station_file, "--output", tmp_path / "parquet")
        *crime_files, station_file = (
            tmp_path / "parquet" / name for name in ("old", "new", "stations")
        )
    assert_rows(
        run("months", *crime_files, "--top", 1), [(2010, 1, 2, 1), (2020, 3, 1, 1)]
    )
    expected_with_ties = [
        ("2010", "01", 2, 1),
        ("2010", "02", 2, 1),
        ("2020", "03", 1, 1),
    ]
    assert_rows(run("months", *crime_files, "--top", 1, "--ties"), expected_with_ties)
    assert_rows(run("street", *crime_files), [("Morning", 2), ("Night", 1), (None, 1)])
    assert_rows(
        run("shape", *crime_files), [("old", 3, 8), ("new", 2, 8), ("filtered", 4, 8)]
    )
    assert_rows(
        run("divisions", *crime_files, "--stations", station_file),
        [("CENTRE, OLD", KM_PER_DEGREE / 2, 2)],
    )


@pytest.mark.parametrize("converted", [False, True])
def test_unused_columns_may_differ_between_files(
    run, tmp_path, station_file, converted
):
    required_columns = "DATE OCC,TIME OCC,AREA,Premis Desc,Weapon Used Cd,LAT,LON"
    values = "01/08/2010,0830,01,STREET,102,1.0,10.0"
    files = [
        write_lines(
            tmp_path / "a.csv", f"No.,Status,{required_columns}", f"1,OP,{values}"
        ),
        write_lines(
            tmp_path / "b.csv", f"{required_columns},Status Cd,Status", f"{values},AR,7"
        ),
    ]
    if converted:
        run("convert", *files, "--output", tmp_path / "parquet")
        files = [tmp_path / "parquet" / name for name in "ab"]
    assert_rows(run("months", *files), [(2010, 1, 2, 1)])
    assert_rows(run("street", *files), [("Morning", 2)])
    assert_rows(
        run("divisions", *files, "--stations", station_file),
        [("CENTRE, OLD", KM_PER_DEGREE, 2)],
    )


def test_reports_from_csv_exports_match_sql_on_source_tables(
    spark, run, sample_dir, tmp_path
):
    *crime_paths, stations_path = paths = [
        f"{tmp_path}/{table}.csv" for table in (*CRIME_TABLES, "police_stations")
    ]
    for path in paths:
        df = DataFolder(spark, sample_dir).read(dataset_name(path))
        writer = df.toDF(*(name.upper().replace("_", " ") for name in df.columns)).write
        writer.csv(
            path,
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
    assert_matches_sql(
        run("street", *crime_paths, "--multi-line"),
        sample_dir,
        reports_sql.STREET_CRIMES_BY_DAY_PART,
    )
    distances = run(
        "divisions", *crime_paths, "--stations", stations_path, "--multi-line"
    )
    assert_matches_sql(distances, sample_dir, reports_sql.DIVISION_FIREARM_DISTANCE)


def test_applies_time_coordinate_and_unit_options(
    run, crime_files, station_file, caplog
):
    street_df = run(
        "street", *crime_files, "--time-encoding", "minutes", "--unknown-time", "Night"
    )
    assert_rows(street_df, [("Afternoon", 2), ("Night", 2)])
    divisions_df = run(
        "divisions",
        *crime_files,
        "--stations",
        station_file,
        "--zero-rule",
        "either",
        "--unit",
        "mi",
    )
    assert_rows(divisions_df, [("CENTRE, OLD", KM_PER_DEGREE / 1.609344, 1)])
    assert "filtered: 3 rows, 8 columns" in caplog.messages


def test_check_unique_rejects_duplicate_precincts(run, tmp_path, crime_files):
    stations_path = write_lines(
        tmp_path / "twice.csv", "X,Y,FID,DIVISION,PREC", "10,0,1,OLD,1", "10,1,2,NEW,01"
    )
    assert run("divisions", *crime_files, "--stations", stations_path).count() == 2
    with pytest.raises(ValueError, match="repeats a key"):
        run("divisions", *crime_files, "--stations", stations_path, "--check-unique")


def test_reports_from_raw_file_lines_match_sql(run, awkward_dir, tmp_path):
    lines_query = """SELECT file_name, list(line_text ORDER BY line_id)
        FROM (FROM crime_lines UNION ALL FROM lookup_lines) GROUP BY file_name"""
    paths = {
        name: write_lines(tmp_path / name, *lines)
        for name, lines in fetch_sql_rows(awkward_dir, lines_query)
    }
    crime_paths = paths["old.csv"], paths["new.v2.csv"]
    assert_matches_sql(
        run("street-lines", *crime_paths),
        awkward_dir,
        reports_sql.STREET_CRIMES_FROM_LINES,
    )
    distances = run(
        "divisions-lines", *crime_paths, "--stations", paths["police_stations.v2.csv"]
    )
    assert_matches_sql(
        distances, awkward_dir, reports_sql.DIVISION_FIREARM_DISTANCE_FROM_LINES
    )


def test_load_conforms_to_data_folder_schema(run, tmp_path):
    path = write_lines(tmp_path / "points.csv", "Zip Code,LON,LAT", "01234,-118.3,34")
    assert_rows(run("load", path, "--table", "geocodes"), [(34.0, -118.3, "01234")])
    lines = [
        (1, "points.csv", "Zip Code,LON,LAT"),
        (2, "points.csv", "01234,-118.3,34"),
    ]
    assert_rows(run("load", path, "--table", "lookup_lines"), lines)
    with pytest.raises(ValueError, match="lacks the columns community"):
        run("load", path, "--table", "zip_income")


def test_reports_are_written_to_separate_folders(
    run, tmp_path, crime_files, station_file
):
    summary_df = run(
        "reports",
        *crime_files,
        "--stations",
        station_file,
        "--output",
        tmp_path / "reports",
    )
    assert {row.report for row in summary_df.collect()} == {
        folder.name for folder in (tmp_path / "reports").iterdir()
    }


def test_sql_prints_its_result(spark, crime_files, capsys):
    main(
        [
            "sql",
            *crime_files,
            "--query",
            "SELECT premis_desc FROM crime_data WHERE dr_no = 2",
        ]
    )
    assert '"THE" BAR, UPSTAIRS' in capsys.readouterr().out


def test_validate_counts_lines_by_status(run, tmp_path):
    path = write_lines(
        tmp_path / "crimes.csv",
        ",".join(schemas.CRIMES.names),
        "," * 26 + "34,-118",
        "short",
        "",
    )
    assert_rows(
        run("validate", path),
        [("header", 1), ("ok", 1), ("field_count", 1), ("blank", 1)],
    )


def test_catalogue_job_writes_to_output_folder(run, awkward_dir, tmp_path):
    summary_df = run("run", "run_all_reports", awkward_dir, "--output", tmp_path)
    assert_matches_sql(summary_df, awkward_dir, reports_sql.ALL_REPORTS)
    assert (tmp_path / "top_months").is_dir()
    with pytest.raises(SystemExit, match="keeps no tables"):
        run("run", "top_months_per_year", awkward_dir, "--output", tmp_path)


def test_every_job_is_listed(capsys):
    main(["list"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())
