import json

from tastemill.cli import JOBS, main
from tastemill.sources.datasets import Dataset


def test_jobs_command_lists_all_jobs_with_summaries(capsys):
    assert main(["jobs"]) == 0

    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


def test_jobs_command_prints_full_description_for_named_job(capsys):
    assert main(["jobs", "user_id_map"]) == 0

    assert "user_index" in capsys.readouterr().out


def test_run_promote_and_versions_commands_use_config_file(
    spark, odd_dir, tmp_path, capsys
):
    config_path = tmp_path / "settings.toml"
    config_path.write_text(
        f"data_dir = '{odd_dir}'\noutput_dir = '{tmp_path}'\n[text]\nmax_features = 4"
    )
    config_args = ["--config", str(config_path)]

    assert main(["run", "item_vectors", *config_args]) == 0
    assert (
        main(["promote", "tfidf-descriptions", "--stage", "Staging", *config_args]) == 0
    )
    assert main(["versions", "tfidf-descriptions", *config_args]) == 0

    version_info = json.loads(capsys.readouterr().out.splitlines()[-1])
    assert (version_info["stages"], version_info["sizes"]["n_terms"]) == (
        ["Staging"],
        4,
    )
    assert (
        Dataset(spark, f"{tmp_path}/item_vectors")
        .read()
        .select("term")
        .distinct()
        .count()
        == 4
    )


def test_expected_failures_print_single_line_errors(spark, tmp_path, capsys):
    empty_dir = str(tmp_path)

    assert main(["run", "current_ratings", "--data", empty_dir]) == 1
    assert (
        main(["run", "current_ratings", "--data", empty_dir, "--output", empty_dir])
        == 1
    )
    assert main(["promote", "als-factors", "--output", empty_dir]) == 1

    messages = [
        line
        for line in capsys.readouterr().err.splitlines()
        if line.startswith("taste")
    ]
    assert len(messages) == 3
    assert "--output" in messages[0] and "interactions" in messages[1]
    assert "no published version" in messages[2]
