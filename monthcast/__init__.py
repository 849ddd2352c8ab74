"""Month-end audience estimation for websites at scale, built on Spark."""

__version__ = "0.1.0"
