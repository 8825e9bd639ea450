"""End-to-end jobs and ready-made catalog queries over a folder of staged tables."""
