"""Isolated Spark sessions whose configuration doesn't leak into other tests."""


def session_with(spark, conf):
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session
