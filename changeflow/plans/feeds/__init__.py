"""Change feeds published to files and topics."""
