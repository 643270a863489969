-- uses: search_results_flatten plan_keywords
SELECT hits.*
FROM search_results_flatten AS hits
ANTI JOIN (FROM landed_responses WHERE items IS NULL) USING (plan_id, task_key, run_at)
WHERE video_id IS NOT NULL AND EXISTS (
    FROM plan_keywords AS words
    WHERE words.plan_id = hits.plan_id AND list_name = 'title_keywords' AND contains(title, keyword))
