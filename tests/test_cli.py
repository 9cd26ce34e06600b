from reelsight.__main__ import available, main


def test_every_listed_result_is_a_function_of_session_and_folder(capsys):
    import inspect
    results = available()
    assert "behavior_stats" in results and "live_counters" in results
    for fn in results.values():
        assert list(inspect.signature(fn).parameters) == ["spark", "folder"]
    main(["--list"])
    assert "user_dashboard" in capsys.readouterr().out.split()
