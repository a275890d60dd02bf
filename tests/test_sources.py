"""CSV sources: by-name binding, quoting, empty versus null, and bad numbers."""

from __future__ import annotations

from epiquery.sources.csv_files import read_articles_csv, read_country_csv
from epiquery.sources.schemas import COUNTRY_DAYS


def test_articles_csv_quoting(spark, tmp_path):
    path = tmp_path / "articles.csv"
    # Made-up article rows for the test: a quoted comma, a doubled quote,
    # an inner newline, a quoted empty title and an unquoted (null) title.
    path.write_text(
        'url,title,abstract,authors,journal,publish_time,source_x,paper_uid\n'
        'u1,"a, b","say ""hi""\nnext line",,J,2020,S,id1\n'
        'u2,"", x ,A,,2021-01-02,S,id2\n'
        'u3,,y,,,,S,id3\n',
        encoding="utf-8",
    )
    rows = {r["paper_uid"]: r for r in read_articles_csv(spark, str(path)).collect()}
    assert rows["id1"]["title"] == "a, b"
    assert rows["id1"]["abstract"] == 'say "hi"\nnext line'
    assert rows["id1"]["authors"] is None
    assert rows["id2"]["title"] == ""
    assert rows["id2"]["abstract"] == " x "
    assert rows["id3"]["title"] is None


def test_articles_from_a_folder_of_files(spark, tmp_path):
    """A large collection comes as many files, which are read side by side; each has its own header."""
    for part in range(20):  # made-up articles with a line break each
        rows = "".join(f'id{part}-{i},"line\nbreak {i}",u\n' for i in range(part))
        (tmp_path / f"part-{part:02}.csv").write_text("paper_uid,title,url\n" + rows, encoding="utf-8")
    found = read_articles_csv(spark, str(tmp_path), {"paper_uid": "paper_uid", "title": "title", "url": "url"})
    rows = found.collect()
    assert len(rows) == len({r["paper_uid"] for r in rows}) == sum(range(20))
    assert all(r["title"].startswith("line\nbreak ") and r["url"] == "u" for r in rows)
    assert found.rdd.getNumPartitions() > 1


def test_country_csv_casts(spark, tmp_path):
    names = [f.name for f in COUNTRY_DAYS.fields]
    values = {n: "" for n in names}
    values.update(
        area_id="0000abcd", date="2020-03-01", administrative_area_level_1="Land", confirmed="12.0",
        deaths="abc", school_closing="-2", ingested_at="2020-03-02 10:00:00.000000",
    )
    order = list(reversed(names))
    path = tmp_path / "days.csv"
    path.write_text(",".join(order) + "\n" + ",".join(values[n] for n in order) + "\n", encoding="utf-8")
    df = read_country_csv(spark, str(path))
    assert df.columns == names
    r = df.first()
    assert r["confirmed"] == 12
    assert r["deaths"] is None
    assert r["school_closing"] == -2
    assert r["iso_alpha_3"] is None
    assert str(r["date"]) == "2020-03-01"
    assert r["ingested_at"].hour == 10
