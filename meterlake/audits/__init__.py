"""Data quality audits that identify, quantify and trace issues in the publisher's source files."""
