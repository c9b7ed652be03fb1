"""Hand-traced cases for DOCTYPE removal, paragraph extraction, cleaning and sentences."""

from tessera.operators import markup as mk

HARBOUR_PAGE = (
    '<page><p>Ferries leave at <b class="t">noon</b> from pier four.</p>'
    "<aside>tickets</aside>\n"
    "<p><em-x>sold out</em-x></p>"
    "<p>Bring a coat! Is it windy? Often.</p></page>"
)


def pages(spark, *markups):
    return spark.createDataFrame([(f"page{i}", m) for i, m in enumerate(markups)], "path string, markup string")


def texts(df):
    return [(r.path, r.para_id, r.text) for r in df.orderBy("path", "para_id").collect()]


def test_inline_elements_go_with_their_text(spark):
    cleaned = mk.clean_paragraphs(mk.extract_paragraphs(pages(spark, HARBOUR_PAGE)))
    assert [t for _, _, t in texts(cleaned)] == ["Ferries leave at  from pier four.", "", "Bring a coat! Is it windy? Often."]
    found = mk.paragraph_sentences(cleaned).orderBy("para_id", "sent_id").collect()
    assert [(s.para_id, s.sentence) for s in found] == [
        (0, "Ferries leave at  from pier four."),
        (2, "Bring a coat!"),
        (2, "Is it windy?"),
        (2, "Often."),
    ]


def test_doctype_only_first_upper_case_one_line_declaration_goes(spark):
    df = pages(spark, '<!DOCTYPE html>\n<!DOCTYPE again>x', "<!doctype html>y", "<!DOCTYPE\nsplit>z", "none")
    out = [r.markup for r in mk.strip_doctype(df).orderBy("path").collect()]
    assert out == ["\n<!DOCTYPE again>x", "<!doctype html>y", "<!DOCTYPE\nsplit>z", "none"]


def test_paragraphs_tolerate_malformed_markup(spark):
    page = (
        '<html><head><script>var s = "</p>"; x = "<p>";</script><style>p {}</style></head><body>'
        "<!-- old <p>gone</p> -->"
        '<p id="1">First &amp; kept</p><p/><pre>code</pre>'
        "<div><p class=x>In a div</div>"
        "<P>upper is not a paragraph</P>"
        "<p>unclosed before footer<div class=footer>foot</div></body></html>"
    )
    out = [t for _, _, t in texts(mk.extract_paragraphs(pages(spark, page, "<html>no paragraphs</html>")))]
    assert out == ["First &amp; kept", "", "In a div", "unclosed before footer<div class=footer>foot"]


def test_unclosed_inline_tags_are_deleted_alone(spark):
    df = spark.createDataFrame([("p", 0, "a <b>bold <i>x</i> y<br/> z")], "path string, para_id int, text string")
    assert mk.clean_paragraphs(df).first().text == "a bold  y z"
