"""Raw table schemas, readers and writers, and parsing of landed HTTP responses."""
