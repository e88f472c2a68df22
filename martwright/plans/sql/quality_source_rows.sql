SELECT * FROM source_finding
