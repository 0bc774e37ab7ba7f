"""Ingest and backfill jobs: whole-year replacement, resumption, CSV reading, quality."""

import os

from climalake.operators.cleaning import clean_observations
from climalake.plans import jobs
from climalake.sources.observations import read_observations_csv

HEADER = "id,date,element,data_value,m_flag,q_flag,s_flag,obs_time\n"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _write(folder, name, body):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(HEADER + body)


def test_csv_reader_keeps_text_and_names_the_file(spark, scratch):
    # Made-up delivery: a padded value, an empty flag, a quoted empty flag, a space flag.
    _write(scratch + "/in", "2020.csv",
           'RS000000001,20200101,TMAX, 12 ,,,S,0700\n'
           'RS000000001,20200102,TMIN,-5,,"",S,0070\n'
           'RS000000001,20200103,PRCP,0,," ",S,\n'
           'RS000000001,20191231,PRCP,0,,,S,\n')
    raw = read_observations_csv(spark, scratch + "/in")
    got = raw.orderBy("date").collect()
    assert [r.src_file for r in got] == ["2020.csv"] * 4
    assert got[1].data_value == " 12 " and got[1].obs_time == "0700"
    assert got[2].q_flag == "" and got[2].obs_time == "0070"
    assert got[3].q_flag == " "
    clean = clean_observations(raw).orderBy("date").collect()
    # The space flag and the row filed in the wrong year are dropped.
    assert [str(r.date) for r in clean] == ["2020-01-01", "2020-01-02"]
