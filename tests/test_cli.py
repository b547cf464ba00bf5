"""The command-line daily run writes stamped results and the CSV exports."""

from tendero.__main__ import main
from tests.conftest import data_dir


def test_daily_run_from_the_command_line(spark, tmp_path, capsys):
    out = tmp_path / "out"
    main(["--landed", data_dir("sf0.001"), "--out", str(out), "--run-id", "20250101_000000",
          "--csv"])
    printed = capsys.readouterr().out
    assert "top5_rentabilidad" in printed and "datos_procesados" in printed
    assert (out / "results" / "merged" / "run_id=20250101_000000").exists()
    assert (out / "csv" / "top_productos_20250101_000000").exists()
