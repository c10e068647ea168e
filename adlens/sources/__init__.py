"""Readers and writers: raw text logs, the typed log, dictionaries, report sinks."""
