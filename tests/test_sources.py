"""Raw-file readers, landing and publishing on small made-up files."""

from tallyhire.plans.staging import bad_payloads, stage_fx_rates
from tallyhire.sources.raw import read_csv_text, read_json_text


def test_csv_keeps_text_and_quoted_commas(spark, tmp_path):
    # Made-up reference rows with a quoted comma, a doubled quote and an empty field.
    path = tmp_path / "discipline.csv"
    path.write_text('discipline_id,discipline,valid_to\n1,"Accounting, Finance & Audit",\n'
                    '2,"The ""Quant"" desk",2024-01-31\n')
    rows = read_csv_text(spark, str(path)).orderBy("discipline_id").collect()
    assert rows[0].discipline == "Accounting, Finance & Audit" and rows[0].valid_to is None
    assert rows[1].discipline == 'The "Quant" desk' and rows[1].discipline_id == "2"


def test_large_csv_file_is_read_in_splits(spark, tmp_path):
    path, limit = tmp_path / "log.csv", "spark.sql.files.maxPartitionBytes"
    path.write_text("id,note\n" + "".join(f'"{i}","a ""made-up"" note, {i}"\n' for i in range(2000)))
    before = spark.conf.get(limit)
    spark.conf.set(limit, "8k")
    try:
        df = read_csv_text(spark, str(path))
        assert df.rdd.getNumPartitions() > 4
        assert {(r.id, r.note) for r in df.collect()} == {(str(i), f'a "made-up" note, {i}') for i in range(2000)}
    finally:
        spark.conf.set(limit, before)


def test_whole_json_files_and_quarantine(spark, tmp_path):
    (tmp_path / "fx").mkdir()
    (tmp_path / "fx" / "rates_2025-01.json").write_text('{"rates": {"2025-01-02": {"EUR": 1.2}}}\n')
    (tmp_path / "bad.json").write_text("<html>503</html>")  # made-up failed download
    df = read_json_text(spark, str(tmp_path))
    assert {r.filename for r in df.collect()} == {"fx/rates_2025-01.json", "bad.json"}
    assert [r.currency_code for r in stage_fx_rates(df).collect()] == ["EUR"]
    assert {r.filename for r in bad_payloads(df).collect()} == {"bad.json"}
