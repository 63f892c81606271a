"""Quality of texts in scripts without spaces, and of odd ones, by a model that has seen none of them."""

from logscope.llm.quality import score_quality, train_quality, words_of
from logscope.tables import read_table

CHINESE = (
    "春天来了，河边的柳树发出了新芽。孩子们放学以后常常到那里去玩，有的放风筝，有的在草地上看书。"
    "老人坐在长椅上晒太阳，慢慢地讲着从前的故事。傍晚的时候，渔船回到码头，人们提着篮子去买鱼。"
)
JAPANESE = (
    "朝早く起きて、駅まで歩いた。空気は冷たかったが、東の空はもう明るくなっていた。"
    "電車の窓から海が見えると、子どもたちは声を上げて喜んだ。昼には小さな店でそばを食べ、午後は古い寺を見て回った。"
)


def test_words_of_scripts_without_spaces():
    assert words_of("plain  text") == ["plain", "text"]
    assert words_of("我们学习。ok") == ["我们", "学习.", "ok"]


def test_prose_without_spaces_is_kept_and_junk_is_not(spark, sf01):
    model = train_quality(read_table(spark, sf01, "documents"))
    texts = [CHINESE, JAPANESE, CHINESE * 3000, "的" * 300, CHINESE, None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.quality for r in score_quality(rows, model).collect()}
    assert min(got[0], got[1], got[2]) > 0.6 and got[3] < 0.5
    assert got[0] == got[4] and got[5] == got[6]
