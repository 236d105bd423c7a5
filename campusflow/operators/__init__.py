"""DataFrame -> DataFrame operators over the message feed and the LMS tables."""
