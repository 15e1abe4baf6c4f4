import glob
import os
import subprocess
import sys
import tempfile
from pathlib import Path

import pytest
from datapaths import data_dir

ROOT = Path(__file__).resolve().parents[1]


def run(*args):
    env = dict(os.environ, PYTHONPATH=str(ROOT))
    return subprocess.run([sys.executable, "-m", "personyear", *args], cwd=ROOT, env=env,
                          capture_output=True, text=True, timeout=600)


def test_list_names_every_job():
    out = run("list")
    assert out.returncode == 0
    names = {line.split()[0] for line in out.stdout.splitlines() if line.strip()}
    assert {"domestic_violence_indicator", "custody_episodes", "quarantine_summary"} <= names


def test_run_writes_the_result():
    out_dir = tempfile.mkdtemp(prefix="personyear-cli-")
    res = run("run", "juvenile_justice_indicator", data_dir("sf0.001"), "--out", out_dir,
              "--master", "local[2]")
    assert res.returncode == 0, res.stderr[-2000:]
    assert os.path.isdir(os.path.join(out_dir, "results", "juvenile_justice_indicator"))
    # One folder per extract folder, so runs on others don't replace its files.
    assert len(glob.glob(os.path.join(
        out_dir, "indicators", "*", "DCJ_JUVENILE_JUSTICE_Admission_person_FY_indicator_1011_1819"))) == 1


def test_run_with_a_label_window():
    out_dir = tempfile.mkdtemp(prefix="personyear-cli-")
    res = run("run", "domestic_violence_indicator_custom_window", data_dir("sf0.001"),
              "--out", out_dir, "--master", "local[2]", "--window", "1718", "1920")
    assert res.returncode == 0, res.stderr[-2000:]
    import pyarrow.parquet as pq
    cols = pq.read_table(os.path.join(out_dir, "results",
                                      "domestic_violence_indicator_custom_window")).column_names
    assert cols == ["ppn", "DV_1718", "DV_1819", "DV_1920"]


# Made-up extracts: one person, in the years 2015-16 and 2019-20.
EXTRACTS = {
    "domestic-violence": ("ppn,Incident_Category,Event_Reported_date",
                          "007,Domestic Violence-No Offence,{day}", "DV"),
    "homelessness": ("ppn,agency_id,Initial_SP_Start,Latest_SP_Finished", "007,3,{day},{day}", "HS"),
    "juvenile-justice": ("AdmissionDate,DischargeDate,PPN", "{day},,007", "JJ_Adm"),
    "school-suspension": ("ppn,SUSPENSION_FROM_DATE,SUSPENSION_TO_DATE", "007,{day},{day}", "Sus"),
}


@pytest.mark.parametrize("outcome", sorted(EXTRACTS))
def test_csv_extract_to_indicator_file_with_a_window(outcome):
    folder = Path(tempfile.mkdtemp(prefix="personyear-cli-"))
    header, line, prefix = EXTRACTS[outcome]
    days = ["31/08/2015 10:30:00", "01/09/2015", "30/08/2019 00:00:00.5"]
    (folder / "extract.csv").write_text("\n".join([header, *[line.format(day=d) for d in days]]) + "\n")
    res = run("csv", outcome, str(folder / "extract.csv"), str(folder / "out"), "--window", "1415", "1617",
              "--single-line", "--master", "local[2]")
    assert res.returncode == 0, res.stderr[-2000:]
    written = Path(res.stdout.split()[-1])
    assert written.name.endswith("_1415_1617")
    lines = {text for part in written.glob("*.csv") for text in part.read_text().splitlines()}
    assert lines == {f"ppn,{prefix}_1415,{prefix}_1516,{prefix}_1617", "007,0,1,0"}
