"""Web archives: ``records`` parses WARC files and ``revisits`` resolves revisit records to their original payloads."""
