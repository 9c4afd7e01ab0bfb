"""Bus source options and topic selection."""


from tonality.plans.collector import kafka_writer_options
from tonality.sources.bus import kafka_options, parse_topics, topic_source
from tonality.sources.tables import read_table


def test_topics_split_without_trimming_and_dedup():
    assert parse_topics("a,b,a") == ["a", "b"]
    assert parse_topics(" a,a") == [" a", "a"]
    assert parse_topics("stream.posts") == ["stream.posts"]


def test_option_maps():
    o = kafka_options("h:9092", "x,y,x")
    assert o["kafka.bootstrap.servers"] == "h:9092"
    assert o["subscribe"] == "x,y"
    assert o["startingOffsets"] == "earliest"
    w = kafka_writer_options("h:9092")
    assert w["kafka.acks"] == "1"
    assert kafka_writer_options("h:9092", "all")["kafka.acks"] == "all"


def test_topic_source_is_a_union_of_single_topics(spark, sf_dir):
    records = read_table(spark, sf_dir, "bus_messages")
    both = topic_source(records, "stream.posts,stream.posts.replay").count()
    one = topic_source(records, "stream.posts").count()
    two = topic_source(records, "stream.posts.replay").count()
    assert both == one + two
    assert topic_source(records, "stream.posts,stream.posts").count() == one
    assert topic_source(records, " stream.posts").count() == 0
    assert topic_source(records).columns == ["key", "value", "topic", "partition", "offset", "timestamp"]
