"""Native column expressions: text splitting, tags, hosts and vectors."""
