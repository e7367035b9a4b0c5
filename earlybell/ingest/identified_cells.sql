-- uses: export_cells, missing_id_placeholders
SELECT c.* REPLACE (coalesce(p.assigned, c.as_text) AS as_text), p.assigned
FROM export_cells c LEFT JOIN missing_id_placeholders p USING (source_table, column_name, line_no)
