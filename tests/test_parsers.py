"""Dump and CSV parsing on small made-up lines, including cut-off and malformed ones."""

import datetime as dt

from shiftmetrics.sources.dump import parse_inserts
from shiftmetrics.sources.sensor_csv import parse_sensor_csv
from shiftmetrics.sources.weather import weather_json_flatten, weather_payload_rejects


def lines_df(spark, lines, file_name="dump.sql"):
    rows = [(i + 1, file_name, i + 1, text) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, line string")


# Made-up dump lines for the test, with the faults real dumps show.
DUMP = [
    "-- comment line",
    "",
    "SET allow_experimental = 1;",
    "INSERT INTO db.production_logs (date, mine_id, shift, tons_extracted, quality_grade) "
    "VALUES ('2024-01-02', 3, 'Day', 120.5, 4.1);",
    "insert into db.production_logs (mine_id, date, shift, quality_grade, tons_extracted) "
    "values (4, '2024-01-03', 'Night ', 5.0, -3.5);\r",
    "  INSERT INTO db.production_logs (date,  mine_id,  shift,  tons_extracted,  quality_grade)"
    "  VALUES ('2024-01-04',  5,  'day',  NULL,  nan) -- fixed by hand (twice)",
    "INSERT INTO db.production_logs (date, mine_id, shift, tons_extracted, quality_grade) VALUES",
    "INSERT INTO db.production_logs (date, mine_id, shift, tons_extracted, quality_grade) "
    "VALUES ('2024-13-40', 5, 'Day', 1.0, 4.0);",
    "INSERT INTO db.production_logs (date, mine_id, shift, tons_extracted) "
    "VALUES ('2024-01-05', 5, 'Day', 1.0, 4.0);",
    "INSERT INTO db.production_logs (date, mine_id, shift, tons_extracted, quality_grade) "
    "VALUES ('2024-01-06', 5, 'Day', abc, 4.0);",
    "INSERT INTO db.mines (mine_id, mine_code, mine_name, location, operational_status) "
    "VALUES (7, 'MINE007', 'O\\'Brien, Pit (old)', NULL, 'ACTIVE ');",
    "OPTIMIZE TABLE db.production_logs FINAL;",
]


def test_dump_production_rows_and_rejects(spark):
    rows, rejects = parse_inserts(lines_df(spark, DUMP), "production_logs")
    got = {r.line_id: r for r in rows.collect()}
    assert sorted(got) == [4, 5, 6]
    assert got[4].date == dt.date(2024, 1, 2) and got[4].tons_extracted == 120.5
    assert got[5].shift == "Night " and got[5].tons_extracted == -3.5 and got[5].mine_id == 4
    assert got[6].tons_extracted is None and got[6].quality_grade is None
    assert sorted(r.line_id for r in rejects.collect()) == [7, 8, 9, 10]


def test_dump_mines_quotes_and_commas(spark):
    rows, rejects = parse_inserts(lines_df(spark, DUMP), "mines")
    [m] = rows.collect()
    assert m.mine_name == "O'Brien, Pit (old)" and m.location is None
    assert m.operational_status == "ACTIVE " and m.mine_id == 7
    assert rejects.count() == 0


# Made-up sensor CSV files for the test; the second orders its columns differently.
CSV_A = ["timestamp,equipment_id,status,fuel_consumption,maintenance_alert",
         "2024-01-01 10:00:00,HT-1,active,12.5,True",
         "2024-01-01T11:00:00.250,\"EX-2\",,NaN,yes",
         "2024-01-01 12:00:00,HT-1,idle,,False,extra",
         "not a time,HT-1,idle,1.0,False",
         "2024-01-01 13:00:00,HT-1,idle,abc,False",
         ""]
CSV_B = ["equipment_id,timestamp,status,maintenance_alert,fuel_consumption",
         "DZ-3,2024-01-02 00:00:01,active,False,7"]


def test_sensor_csv(spark):
    rows = ([(i + 1, "a.csv", i + 1, t) for i, t in enumerate(CSV_A)]
            + [(100 + i, "b.csv", i + 1, t) for i, t in enumerate(CSV_B)])
    df = spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, line string")
    readings, rejects = parse_sensor_csv(df)
    got = {r.line_id: r for r in readings.collect()}
    assert sorted(got) == [2, 3, 101]
    assert got[2].maintenance_alert is True and got[2].fuel_consumption == 12.5
    assert got[3].equipment_id == "EX-2" and got[3].status is None
    assert got[3].fuel_consumption is None and got[3].maintenance_alert is None
    assert got[3].timestamp == dt.datetime(2024, 1, 1, 11, 0, 0, 250000)
    assert got[101].equipment_id == "DZ-3" and got[101].fuel_consumption == 7.0
    assert {r.line_id: r.reason for r in rejects.collect()} == {
        4: "field_count", 5: "bad_timestamp", 6: "bad_number"}


# Made-up weather responses for the test.
PAYLOADS = [
    (1, '{"daily": {"time": ["2024-01-01", "2024-01-02"], '
        '"temperature_2m_mean": [25.04, null], "precipitation_sum": [0.15]}}'),
    (2, ""),
    (3, '{"daily": {"time": ["2024-01-01"'),
    (4, '{"error": true, "reason": "rate limited"}'),
    (5, '{"latitude": 1.0}'),
    (6, '{"daily": {"time": "2024-01-01", "temperature_2m_mean": [], '
        '"precipitation_sum": []}}'),
]


def payloads(spark):
    rows = [(i, dt.datetime(2024, 1, 3), dt.date(2024, 1, 2), b) for i, b in PAYLOADS]
    return spark.createDataFrame(rows, "payload_id bigint, fetched_at timestamp_ntz, "
                                       "request_date date, body string")


def test_weather_flatten_aligns_by_position(spark):
    rows = sorted(tuple(r) for r in weather_json_flatten(payloads(spark)).collect())
    assert [(r[0], r[1], r[3], r[4], r[5]) for r in rows] == [
        (1, 0, dt.date(2024, 1, 1), 25.04, 0.15), (1, 1, dt.date(2024, 1, 2), None, None)]


def test_weather_rejects_reasons(spark):
    got = {r.payload_id: r.reason for r in weather_payload_rejects(payloads(spark)).collect()}
    assert got == {2: "empty", 3: "invalid_json", 4: "error", 5: "no_daily", 6: "no_daily"}
