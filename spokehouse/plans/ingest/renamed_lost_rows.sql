-- uses: detect_misnamed_files
-- The rows that staging loses, under a name that implies their layout. The real name rides in load_id.
SELECT raw_data,
       MAP {'slash': '2015', 'shifted': '2022', 'plain': ''}[best_layout] AS filename,
       file_row_number, file_modified_time,
       {'id': load_id, 'filename': layout_fits.filename, 'layout': best_layout} AS load_id,
       loaded_at
FROM layout_fits JOIN detect_misnamed_files USING (filename, named_layout)
WHERE best_layout IN layouts AND named_layout NOT IN layouts
