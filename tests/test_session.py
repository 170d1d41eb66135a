"""Shared working folders: taken from the session, with a local-only fallback."""

from zonecast import session


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.values[key] = value


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self.checkpoint = checkpoint

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = path


class _Session:
    def __init__(self, master, conf=None, checkpoint=None):
        self.conf = _Conf(dict(conf or {}))
        self.sparkContext = _Context(master, checkpoint)


def test_root_comes_from_the_session_setting():
    s = _Session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/ck/"})
    assert session.shared_root(s) == "hdfs:///shared/ck"
    assert session.workspace(s, "job").startswith("hdfs:///shared/ck/zonecast/job-")
    assert session.workspace(s, "job") != session.workspace(s, "job")


def test_root_without_a_setting_is_the_warehouse():
    s = _Session("spark://cluster:7077", {"spark.sql.warehouse.dir": "hdfs:///warehouse"})
    assert session.shared_root(s) == "hdfs:///warehouse"


def test_shuffle_partitions_are_restored(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    with session.shuffle_partitions(spark, 3):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
