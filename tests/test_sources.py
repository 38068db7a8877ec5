"""CSV feed reading: declared schema, quoting, tokens and over-long rows."""

from vitrine.session import settings
from vitrine.sources import feed_lines, read_catalogue_csv
from vitrine.sources.catalogue import read_csv_records

# Made-up feed lines: a quoted line break, doubled quotes, a token and a
# line with one field too many.
CSV = ('label,brand,name,price,rank,ingredients,combination,dry,normal,oily,sensitive\n'
       'Serum,A,"two\nlines",10,4,"a ""q"", b",1,0,0,0,0\n'
       'Toner,B,p2,N/A,4,a,1,0,0,0,0\n'
       'Toner,B,p3,10,4,a,1,0,0,0,0,EXTRA\n'
       'Toner,B,p4,10,4\n')


def test_csv_reader(spark, tmp_path):
    (tmp_path / "catalogue_x_20260101_000000_42.csv").write_text(CSV)
    raw = read_catalogue_csv(spark, str(tmp_path))
    rows = raw.orderBy("line_no").collect()
    assert [r.file_id for r in rows] == [42] * 4
    assert rows[0].name == "two\nlines"
    assert rows[0].ingredients == 'a "q", b'
    assert rows[0]._corrupt_record is None
    assert rows[2]._corrupt_record == "Toner,B,p3,10,4,a,1,0,0,0,0,EXTRA"
    assert (rows[3].name, rows[3].ingredients, rows[3].oily, rows[3]._corrupt_record) == ("p4", None, None, None)
    lines = feed_lines(raw).orderBy("line_no").collect()
    assert lines[1].price is None
    assert raw.schema["price"].dataType.simpleString() == "string"
    assert raw.schema["combination"].dataType.simpleString() == "bigint"


def test_each_csv_file_has_its_own_layout(spark, tmp_path):
    """Made-up files: other column order, absent flags, Windows line ends, long and doubled quotes."""
    (tmp_path / "catalogue_x_20260101_000000_1.csv").write_text(
        'Name,Brand,Label,Price,Rank,Ingredients\r\n' + ',A,Serum,1,2,"a"\r\n' + f'"{"q" * 40000}""{"x,"  * 9000}",A,Serum,1,2,b,c\r\n')
    (tmp_path / "catalogue_x_20260101_000000_2.csv").write_text(CSV)
    one = read_catalogue_csv(spark, str(tmp_path)).where("file_id = 1").orderBy("line_no").collect()
    assert [(r.line_no, r.name, r.brand, r.label, r.price, r.ingredients, r.dry) for r in one] == [
        (2, "", "A", "Serum", "1", "a", None), (3, "q" * 40000 + '"' + "x," * 9000, "A", "Serum", "1", "b", None)]
    assert one[0]._corrupt_record is None and one[1]._corrupt_record.endswith(",b,c")


def test_csv_records_are_numbered_where_they_are_read(spark, tmp_path, capsys):
    # Made-up files that are read in several splits.
    for file_id in (1, 2):
        lines = ["Label,Brand,Name", *(f"x,brand {file_id},name {i}" for i in range(2, 3000))]
        (tmp_path / f"catalogue_{file_id}.csv").write_text("\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        records = read_csv_records(spark, str(tmp_path), multi_line=False)
        records.explain("formatted")
        rows = records.select("file_id", "line_no", "fields", "header").collect()
    moved = [part for part in capsys.readouterr().out.split("\n\n") if " Exchange\n" in part]
    assert moved and not any("record#" in part for part in moved)
    assert len(rows) == 2 * 2999 and {tuple(r.header) for r in rows} == {("label", "brand", "name")}
    assert all(r.fields[1:] == [f"brand {r.file_id}", f"name {r.line_no}"] for r in rows if r.line_no > 1)
