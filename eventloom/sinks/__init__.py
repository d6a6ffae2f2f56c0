"""Writers: the event table, quarantine, documents, topic messages, relational layout."""
