"""Tests for the batch job and dashboard on a small bank dataset with hand-computed expected values.

All records, including the corrupted spellings, and the database credentials are synthetic.
"""

import csv
import gzip
from pathlib import Path

import pytest
from pytest import approx

from branchtally.cli import main
from branchtally.plans.cleaning import clean_sales
from branchtally.reports import pages
from branchtally.reports.queries import page_geography
from tests.support import collect_tuples

SOURCES = {
    "clientes.csv": """ID , Segmento,Cliente_Estrategico,Ciudad
1, Premium ,1,10
2,MASIVO,,20
2,premium,1,10
3,masivo,0,99
4,,1,10
""",
    "ciudades.csv": """id_ciudad,ciudad,departamento,region
10,Bogot+a,Cundinamarca,Centro
20,IbaguÃ©,Tolima,Región Sur
20,Otra,Otro,Norte
""",
    "sucursales.csv": """id_sucursal,sucursal,ciudad,gerente
100,Norte,20,Rodri?guez
200,Sur,10,Rodriguez
200,Copia,10,Otro
300,Plaza,10,
""",
    "ventas.csv": """id_cliente,fecha,producto,monto,ganancia,rentabilidad_tasa,sucursal_venta
1,03/01/2024,hipotecario,100,10,0.10,100
1,03/01/2024,hipotecario,100,10,0.10,100
1,3/1/2024,hipotecario,100,10,0.10,100
2,10/01/2024,cdt,200,20,0.02,200
2,17/01/2024,cdt,300,30,0.04,300
1,24/01/2024,Libranza,400,60,0.15,999
3,31/01/2024,libranza,500,30,x,100
9,07/02/2024,hipotecario,600,60,0.16,200
4,14/02/2024,,0,NA,0.05,100
2,15/02/2024,cdt,700,5,0.03,200
,14/02/2024,cdt,100,1,0.01,100
1,31/02/2024,cdt,100,1,0.01,100
1,14/02/2024,cdt,abc,1,0.01,100
""",
}


def write_sources(
    source_dir: Path, overrides: dict[str, str | None] | None = None
) -> str:
    for name, text in {**SOURCES, **(overrides or {})}.items():
        if text is not None:
            (source_dir / name).parent.mkdir(parents=True, exist_ok=True)
            (source_dir / name).write_bytes(text.encode("latin-1"))
    return str(source_dir)


@pytest.fixture(scope="module")
def warehouse_dir(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("etl") / "not yet there")


def collect_page_tables(page: pages.Page) -> dict[str, list[tuple]]:
    return {name: collect_tuples(df) for name, df in page.tables().items()}


def test_command_line(spark, tmp_path, small_dir, capsys):
    warehouse_path = str(tmp_path / "warehouse")
    reports_path = tmp_path / "reports"
    with pytest.raises(SystemExit, match="does not exist"):
        main(["options", warehouse_path])
    main(["etl", write_sources(tmp_path / "in"), warehouse_path])
    main(
        [
            "page",
            warehouse_path,
            "geography",
            "--from-csv",
            "--years",
            "2024",
            "--segments",
            "masivo",
        ]
    )
    stdout = capsys.readouterr().out
    assert "Ibagué" in stdout and "Bogotá" not in stdout

    main(["publish", warehouse_path, str(reports_path)])
    assert len(list(reports_path.iterdir())) == 12
    main(
        [
            "query",
            small_dir,
            "rejected_sales",
            "--store",
            str(reports_path),
            "--rows",
            "1",
        ]
    )
    assert (
        "producto" in spark.read.parquet(str(reports_path / "rejected_sales")).columns
    )
    main(["list"])
    assert "branch_scorecard" in capsys.readouterr().out
