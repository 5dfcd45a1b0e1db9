"""End-to-end CLI tests, from a classic CSV export to a stored result."""

from datetime import date

import pytest

from raceline import cli
from raceline.catalog import jobs

# A synthetic export of one race.
CSV_EXPORT_FILES = {
    "circuits.csv": 'circuitId,circuitRef,name,lat,lng\n1,zev,"Zev, North",1.5,2.5',
    "constructors.csv": "constructorId,name,nationality\n1,Arrow,Zevian",
    "drivers.csv": "driverId,number,code,dob\n1,\\N,ABC,1981-07-29\n2,7,\\N,\\N",
    "races.csv": 'raceId,year,round,circuitId,name,date,time\n9,2022,1,1,"São Zev Grand Prix",2022-03-20,15:00:00',
    "qualifying.csv": 'qualifyId,raceId,driverId,constructorId,q1,q2,q3\n1,9,1,1,"1:31.471","1:30.000",\\N',
    "results.csv": "resultId,raceId,driverId,constructorId,grid,position\n1,9,1,1,2,1\n2,9,2,1,1,\\N",
    "weather/2022_São Zev Grand Prix.json": '{"data": [{"dt": 1647788400, "weather": [{"main": "Rain"}]}]}',
}


def run(spark, *args) -> None:
    cli.run(spark, cli.build_parser().parse_args(list(map(str, args))))


def test_help_lists_every_job_with_description():
    help_text = " ".join(cli.build_parser().format_help().split())
    assert all(
        f"{name} {job.__doc__.split()[0]}" in help_text for name, job in jobs().items()
    )
