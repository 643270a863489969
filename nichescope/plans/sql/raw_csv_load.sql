-- uses: csv_load_audit
SELECT file_id, record_no, kind, subject_id,
    if(len(fields) = 12, fields[:11] || [NULL, fields[12]], fields) AS fields
FROM landed_records JOIN csv_load_audit USING (file_id) JOIN landed_files USING (file_id)
WHERE verdict = 'loaded' AND record_no > 0
