"""DataFrame -> DataFrame operators over keyed, timestamped readings."""
