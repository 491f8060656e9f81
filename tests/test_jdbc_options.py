"""Connection options come from the environment only."""

from ticketlens.sources.jdbc import connection_options


def test_options_from_environment():
    # Made-up connection settings for the test.
    env = {"TICKETS_DB_URL": "jdbc:postgresql://db.example:5432/fines", "TICKETS_DB_USER": "analyst",
           "TICKETS_DB_PASSWORD": "not-a-real-password"}
    opts = connection_options(env)
    assert opts == {"url": env["TICKETS_DB_URL"], "user": "analyst", "password": "not-a-real-password"}
