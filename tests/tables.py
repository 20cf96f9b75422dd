"""Small tables of files, sensor settings and stations that tests build."""

import datetime

FILES = ("file_id string, station_id string, file_format string, skiprows int, columns array<string>, "
         "columns_new array<string>, new_setup timestamp_ntz, nodata array<string>, last_good_data_line bigint, priority int")
SETUP = ("setup_id bigint, file_id string, valid_from timestamp_ntz, valid_to timestamp_ntz, utc_offset int, "
         "pls_m_1 string, pls_m_2 string, pls_m_3 string, current_offset_1 double, current_offset_2 double, "
         "current_offset_3 double, p_offset_1 double, p_offset_2 double, p_offset_3 double, p_offset_a double, "
         "dh_bolt_1 double, dh_bolt_2 double, dh_bolt_3 double, dh_diver_1 double, dh_diver_2 double, dh_diver_3 double, "
         "dh_0 double, h_offset_1 double")
START = datetime.datetime(2024, 5, 1)


def write(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def file_row(file_id, columns, priority, cap=None):
    return (file_id, "s", "tx", 0, ["time", *columns], None, None, ["NAN"], cap, priority)


def setup_row(setup_id, file_id, since=None, until=None, bolt=None):
    return (setup_id, file_id, since, until, 0, "pressure", None, None, None, None, None, 0.0, None, None, 0.0,
            bolt, None, None, 0.0, None, None, 0.0, None)


STATIONS = ("station_id string, temp_model boolean, lvl_a_2 double, lvl_b_2 double, lvl_a_3 double, lvl_b_3 double, "
            "air_a double, air_b double")
LINES = "file_id string, station_id string, line_no bigint, line string"
PIECES = "arrival_id bigint, file_id string, first_line bigint, last_line bigint, received_at timestamp_ntz"
